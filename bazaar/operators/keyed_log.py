"""A stored table that grows by feeds and is kept small by merging them.

Each feed adds its own rows, already reduced to one per key. Rewriting the
whole table for every feed would cost ever more, and reading ever more feeds
would too, so feeds are merged as they pile up: eight feeds into one part,
eight such parts into a larger one, and so on. After n feeds a reader opens
about 7 log8(n) parts at most, and a row has been rewritten log8(n) times.

A part is a folder named by the first and last feed it holds. It counts from
the moment Spark's ``_SUCCESS`` marker is in it, and then replaces the parts
inside its range. So readers go on while parts are merged, and a write that
stopped leaves nothing that counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN_IN = 8


class Part(NamedTuple):
    first: int
    last: int
    folder: str

    @property
    def feeds(self) -> int:
        return self.last - self.first + 1


class KeyedLog:
    """The table at ``path``. ``combine`` reduces rows of several feeds to one per key.

    ``combine`` must give the same result however the feeds are grouped. One
    process at a time may add or merge; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine
        self._own: set[str] = set()  # parts written by this object

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _list(self, pattern: str) -> list[str]:
        """Paths below the table's folder that match, relative to it."""
        fs, path = self._path(pattern)
        depth = pattern.count("/") + 1
        return ["/".join(s.getPath().toString().split("/")[-depth:]) for s in fs.globStatus(path) or []]

    def _numbers(self) -> dict[str, int]:
        """Every feed's number, in the order the feeds were first announced."""
        split = (name.removeprefix("feeds/").partition("-") for name in self._list("feeds/*"))
        return {unquote(feed): int(number) for number, _, feed in sorted(split, key=lambda s: int(s[0]))}

    def _complete(self) -> list[Part]:
        names = (marker.split("/")[1] for marker in self._list("parts/*/_SUCCESS"))
        return [Part(*map(int, name.split("-")[:2]), f"{self.path}/parts/{name}") for name in names]

    def _cover(self, before: int | None = None) -> list[Part]:
        """The fewest parts that hold every feed (numbered below ``before``) once."""
        chosen: list[Part] = []
        for part in sorted(self._complete(), key=lambda p: (p.first, -p.last, p.folder)):
            if (before is None or part.last < before) and (not chosen or part.first > chosen[-1].last):
                chosen.append(part)
        return chosen

    def _read(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p.folder for p in parts])

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = f"{self.path}/parts/{first}-{last}-{uuid.uuid4().hex[:8]}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(folder)
        self._own.add(folder)

    def feeds(self) -> list[str]:
        """The feeds whose rows are in the table, in the order they were added."""
        held = self._cover()
        return [feed for feed, n in self._numbers().items() if _holds(held, n)]

    def add(self, feed: str, rows: Callable[[], DataFrame]) -> None:
        """Add the rows of ``feed``, one per key, unless the table already holds that feed."""
        numbers, held = self._numbers(), self._cover()
        if feed in numbers and _holds(held, numbers[feed]):
            return
        if feed not in numbers:
            numbers[feed] = max(numbers.values(), default=-1) + 1
            fs, path = self._path(f"feeds/{numbers[feed]}-{quote(feed, safe='')}")
            fs.mkdirs(path)
        self._merge_levels(held)
        self._write(rows(), numbers[feed], numbers[feed])

    def _merge_levels(self, held: list[Part]) -> None:
        """While the newest eight parts are adjacent and hold equally many feeds, make them one."""
        while True:
            newest = held[-FAN_IN:]
            if len(newest) < FAN_IN or len({p.feeds for p in newest}) > 1 or not _adjacent(newest):
                return
            self._merge(newest)
            held = self._cover()

    def _merge(self, parts: list[Part]) -> None:
        self._write(self.combine(self._read(parts)), parts[0].first, parts[-1].last)

    def compact(self) -> None:
        """Merge all adjacent parts, so that the stored table has one row per key."""
        runs: list[list[Part]] = []
        for part in self._cover():
            if runs and _adjacent([runs[-1][-1], part]):
                runs[-1].append(part)
            else:
                runs.append([part])
        for run in runs:
            if len(run) > 1:
                self._merge(run)

    def rows(self) -> DataFrame:
        """The table, one row per key."""
        parts = self._cover()
        return self._read(parts) if len(parts) == 1 else self.combine(self._read(parts))

    def rows_before(self, feed: str) -> DataFrame:
        """Rows of the feeds before ``feed``, as they were added or merged: a key may have several."""
        return self._read(self._cover(self._numbers()[feed]))

    def rows_of(self, feed: str) -> DataFrame:
        """The rows that ``feed`` added; only for the newest feed, whose rows lie by themselves."""
        number = self._numbers()[feed]
        return self._read([p for p in self._complete() if p.first == p.last == number][:1])

    def remove_merged(self) -> None:
        """Delete the parts that this object wrote and a larger part replaced, once nothing reads them any more."""
        current = {p.folder for p in self._cover()}
        for folder in self._own - current:
            fs, path = self._path(folder.removeprefix(f"{self.path}/"))
            fs.delete(path, True)
        self._own &= current


def _holds(parts: list[Part], number: int) -> bool:
    return any(p.first <= number <= p.last for p in parts)


def _adjacent(parts: list[Part]) -> bool:
    return all(a.last + 1 == b.first for a, b in zip(parts, parts[1:]))


def sums_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A ``combine`` for tables whose other columns are counts and amounts to be added up."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name not in keys])

    return combine
