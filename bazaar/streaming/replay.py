"""Replaying stored history through a streaming job.

A streaming job normally watches a folder where each load lands new files.
To backfill it from tables already at rest, the history is landed in that
folder in time order, a slice at a time, and the job is run once after each
slice until it has caught up (``Trigger.AvailableNow``), then stopped. Every
run after the first is a restart from the job's checkpoint, so a backfill also
exercises recovery.

Slices are contiguous ranges of the time column cut at approximate quantiles,
so rows sharing a time value always land together, and each slice is written
by one distributed Spark job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import wall_clock


def cut_points(df: DataFrame, time_col: str, slices: int) -> list:
    """Up to ``slices - 1`` increasing values of ``time_col`` splitting it into slices."""
    if slices <= 1:
        return []
    quantiles = [i / slices for i in range(1, slices)]
    cuts = df.agg(F.percentile_approx(time_col, quantiles, 1000)).first()[0] or []
    return sorted(set(c for c in cuts if c is not None))


def land_slice(df: DataFrame, time_col: str, folder: str, after, upto) -> None:
    """Append the rows with ``after < time_col <= upto`` (open ends for None) to ``folder``."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(time_col) > wall_clock(after))
    if upto is not None:
        cond = cond & (F.col(time_col) <= wall_clock(upto))
    df.where(cond).write.mode("append").parquet(folder)


def replay(feeds: dict[str, tuple[DataFrame, str, str]], slices: int, run_once: Callable[[], None]) -> None:
    """Land every feed slice by slice and call ``run_once`` after each slice.

    ``feeds`` maps a name to (frame, time column, landing folder). The cut
    points come from the first feed, so all feeds advance through the same
    time ranges together.
    """
    first_df, first_time, _ = next(iter(feeds.values()))
    cuts = cut_points(first_df, first_time, slices)
    bounds = list(zip([None, *cuts], [*cuts, None]))
    for after, upto in bounds:
        for df, time_col, folder in feeds.values():
            land_slice(df, time_col, folder, after, upto)
        run_once()
