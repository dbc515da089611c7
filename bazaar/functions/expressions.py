"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Ratios and means are computed in exact decimal arithmetic and
rounded once, half away from zero, never through doubles.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts) -> Column:
    """'yyyy-MM' of a wall-clock timestamp; NULL stays NULL."""
    return F.substring(_c(ts).cast("string"), 1, 7)


def deliver_days(carrier="order_delivered_carrier_date", customer="order_delivered_customer_date") -> Column:
    """Calendar-date boundaries from carrier hand-off to arrival; may be negative."""
    return F.datediff(F.to_date(_c(customer)), F.to_date(_c(carrier))).cast(IntegerType())


def late_flag(actual="order_delivered_customer_date", promised="order_estimated_delivery_date") -> Column:
    """1 when arrival is strictly after the promise (full timestamps), else 0; NULL gives 0."""
    return F.when(_c(actual) > _c(promised), 1).otherwise(0).cast(ByteType())


def installment_flag(installments="payment_installments") -> Column:
    """1 when paid in more than one installment; 0, 1 and NULL give 0."""
    return F.when(_c(installments) > 1, 1).otherwise(0).cast(ByteType())


def item_amount(price="price", freight="freight_value") -> Column:
    """Price plus freight; NULL when either is NULL."""
    return _c(price) + _c(freight)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def percent(n, d, scale: int = 2) -> Column:
    """``n * 100 / d`` rounded half away from zero; NULL when ``d`` is 0 or NULL.

    The operands are cast to narrow decimals so the quotient keeps at least
    fifteen fractional digits before the single rounding.
    """
    num = _c(n).cast(DecimalType(19, 0)) * F.lit(100).cast(DecimalType(3, 0))
    return F.round(F.try_divide(num, _c(d).cast(DecimalType(19, 0))), scale)


def rounded_quotient(n, d, scale: int) -> Column:
    """``n / d`` rounded half away from zero to ``scale`` places; NULL when ``d`` is 0 or either is NULL.

    Both operands have two decimal places at most. Whole hundredths are divided
    as integers, so the result is rounded exactly once; a decimal division
    would first cut the quotient to a few places.
    """
    top, bottom = (F.round(_c(x).cast(DecimalType(32, 2)) * F.lit(100).cast(DecimalType(3, 0)), 0).cast(DecimalType(30, 0)) for x in (n, d))
    twice = F.lit(2 * 10**scale).cast(DecimalType(7, 0))
    size = F.nullif(F.abs(bottom), F.lit(0).cast(DecimalType(30, 0)))
    steps = F.call_function("div", F.abs(top) * twice + size, size * F.lit(2).cast(DecimalType(1, 0)))
    signed = F.when((top < 0) != (bottom < 0), -steps).otherwise(steps)
    return signed.cast(DecimalType(19, 0)) * F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))


def decimal_percent(n, d, scale: int = 2) -> Column:
    """``n * 100 / d`` for decimal operands, rounded once; NULL when ``d`` is 0."""
    return rounded_quotient(_c(n).cast(DecimalType(30, 2)) * F.lit(100).cast(DecimalType(3, 0)), d, scale)


def exact_mean(total, count, scale: int = 2) -> Column:
    """``total / count`` in decimal, rounded once; NULL when ``count`` is 0."""
    return rounded_quotient(total, count, scale)


def integer_mean(values, scale: int = 2) -> Column:
    """Aggregate: exact mean of an integer column as a decimal; NULL if none."""
    v = _c(values)
    return exact_mean(F.sum(v.cast(DecimalType(19, 0))), F.count(v), scale)


def wall_seconds(ts) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, using no time zone.

    Calendar days times 86,400 plus the time of day, so daylight-saving
    changes of the session's zone never move the result.
    """
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed), zone-free."""
    return wall_seconds(later) - wall_seconds(earlier)


def nonnull_count(*cols) -> Column:
    """How many of the given columns are not NULL."""
    out = F.lit(0)
    for c in cols:
        out = out + F.when(_c(c).isNotNull(), 1).otherwise(0)
    return out


def wall_clock(value: datetime | None) -> Column:
    """A wall-clock constant. It is passed as text: a datetime constant would be moved between the machine's and the session's time zones."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def etl_stamp(value: datetime | None = None) -> Column:
    """One load time for a whole write: the caller's value, else now to the second."""
    if value is not None:
        return wall_clock(value.replace(microsecond=0))
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def now_stamp() -> datetime:
    """A wall-clock stamp fixed once on the driver, so every row of a run shares it."""
    return datetime.now().replace(microsecond=0)
