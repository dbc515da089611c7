"""Parsing landed CSV export lines into typed rows, with a reason for every bad line.

Export files land as rows of ``landing_export_lines`` (file_name, line_no,
line, arrived_at). Each file holds one kind of record, named by its prefix
(``orders_``, ``payments_``, ``items_``), and starts with a header line that
is skipped whatever its names.

Splitting is done with one regular expression inside the JVM: a field is
either a quoted run (``"`` … ``"`` with ``""`` for a quote) or an unquoted run
without commas that does not start with a quote, and must sit between commas
or line ends. Re-joining the fields with commas gives the line back exactly
when it is well formed; otherwise (an unclosed quote, text after a closing
quote) the line fails with ``field_count``. Every check after that is a
built-in column expression, so parsing stays in whole-stage generated code.

Value rules: an unquoted ``\\N`` is NULL; an empty timestamp is NULL; other
empty text stays ''; numbers must be present and numeric; timestamps must be
``yyyy-MM-dd HH:mm:ss``; money has at most eight integer digits after
rounding half away from zero to two places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# One CSV field between commas or line ends (Java regex, group 1). In Java ``$`` also
# matches before a final line separator, so ends are written ``\z``.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]|"")*"|[^,"][^,]*|)(?=,|\z)'
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_MARK = "\\N"
BYTE_ORDER_MARK = "\ufeff"
MONEY = DecimalType(10, 2)

# Reasons a data line is refused, in the order they are checked per field.
FIELD_COUNT, NULL_KEY, BAD_TIMESTAMP, BAD_NUMBER, TOO_LONG = (
    "field_count",
    "null_key",
    "bad_timestamp",
    "bad_number",
    "too_long",
)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'text', 'key', 'timestamp', 'int' or 'money'
    max_length: int | None = None


KINDS: dict[str, list[Field]] = {
    "orders": [
        Field("order_id", "key", 50),
        Field("customer_id", "text", 50),
        Field("order_status", "text", 20),
        Field("order_purchase_timestamp", "timestamp"),
        Field("order_approved_at", "timestamp"),
        Field("order_delivered_carrier_date", "timestamp"),
        Field("order_delivered_customer_date", "timestamp"),
        Field("order_estimated_delivery_date", "timestamp"),
    ],
    "payments": [
        Field("order_id", "text", 50),
        Field("payment_sequential", "int"),
        Field("payment_type", "text", 30),
        Field("payment_installments", "int"),
        Field("payment_value", "money"),
    ],
    "items": [
        Field("order_id", "text", 50),
        Field("order_item_id", "int"),
        Field("product_id", "text", 50),
        Field("seller_id", "text", 50),
        Field("shipping_limit_date", "timestamp"),
        Field("price", "money"),
        Field("freight_value", "money"),
    ],
}


def clean_line(line) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    text = F.col(line) if isinstance(line, str) else line
    no_cr = F.regexp_replace(text, r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")


def typed_field(text: Column, is_null: Column, field: Field) -> tuple[Column, Column]:
    """(value, error reason or NULL) of one field.

    ``text`` is the field without its CSV quotes and ``is_null`` tells whether
    it was an unquoted ``\\N``.
    """
    if field.kind in ("text", "key"):
        value = F.when(~is_null, text)
        checks = [(is_null, NULL_KEY)] if field.kind == "key" else []
        checks.append((F.char_length(value) > field.max_length, TOO_LONG))
    elif field.kind == "timestamp":
        present = ~is_null & (text != "")
        well_formed = text.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNotNull()
        value = F.when(present & well_formed, F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)))
        checks = [(present & ~well_formed, BAD_TIMESTAMP)]
    elif field.kind == "int":
        number = F.when(text.rlike(INTEGER_PATTERN), text).try_cast(IntegerType())
        value = F.when(~is_null, number)
        checks = [(~is_null & number.isNull(), BAD_NUMBER)]
    elif field.kind == "money":
        # Rounding to two places depends on the third alone; a cast of all digits would round twice.
        shown = F.regexp_extract(F.when(text.rlike(DECIMAL_PATTERN), text), r"^[+-]?\d+(?:\.\d{1,3})?", 0)
        rounded = F.round(shown.try_cast(DecimalType(38, 3)), 2)
        fits = F.coalesce(F.abs(rounded) < F.lit(100000000), F.lit(False))
        value = F.when(~is_null & fits, rounded.cast(MONEY))
        checks = [(~is_null & ~fits, BAD_NUMBER)]
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    error = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        error = F.when(cond, F.lit(reason)) if error is None else error.when(cond, F.lit(reason))
    return value, error


def typed_lines(rows: DataFrame, kind: str, text_col: str = "_text") -> DataFrame:
    """``rows`` with ``reason`` (NULL when good) and the kind's typed fields added.

    ``text_col`` holds the line without its carriage return and byte-order
    mark; it is split here and dropped from the result.

    The split and unquoted fields come out of a generator (``inline`` of a
    one-element array). Filters on the parsed columns, such as
    ``reason IS NOT NULL``, cannot be pushed below a generator, so the
    regular expressions run once per line instead of being copied into every
    check that reads a field.
    """
    fields = KINDS[kind]
    keep = [c for c in rows.columns if c != text_col]
    split = rows.select(*keep, text_col, F.regexp_extract_all(F.col(text_col), F.lit(FIELD_PATTERN), 1).alias("_f"))
    unquoted = []
    for i in range(len(fields)):
        raw = F.get(F.col("_f"), i)
        quoted = raw.startswith('"')
        unquoted.append(
            F.when(quoted, F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')).otherwise(raw).alias(f"_t{i}")
        )
        unquoted.append((~quoted & (raw == F.lit(NULL_MARK))).alias(f"_n{i}"))
    well_formed = (F.size("_f") == len(fields)) & (F.array_join("_f", ",") == F.col(text_col))
    fields_df = split.select(*keep, F.inline(F.array(F.struct(well_formed.alias("_ok"), *unquoted))))
    typed, errors = [], []
    for i, field in enumerate(fields):
        value, error = typed_field(F.col(f"_t{i}"), F.col(f"_n{i}"), field)
        typed.append(F.when(F.col("_ok"), value).alias(field.name))
        errors.append(error)
    reason = F.when(~F.col("_ok"), F.lit(FIELD_COUNT)).otherwise(F.coalesce(*errors))
    return fields_df.select(*keep, reason.alias("reason"), *typed)


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of ``kind`` files, each with its typed fields and ``reason`` (NULL when good).

    Columns: file_name, arrived_at, line_no, line (without the trailing
    carriage return), is_data (not the header), reason, then the kind's
    fields. The header line gets no reason.
    """
    rows = lines.where(F.col("file_name").startswith(kind + "_")).select(
        "file_name",
        "arrived_at",
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("line"),
        (F.col("line_no") > 1).alias("is_data"),
        clean_line("line").alias("_text"),
    )
    out = typed_lines(rows, kind)
    return out.withColumn("reason", F.when(F.col("is_data"), F.col("reason")))
