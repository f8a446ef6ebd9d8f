"""The registrar's tables as one bundle of lazily read DataFrames."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus.session import cut_shuffles_for

TABLE_NAMES = (
    "enrollments", "students", "courses", "offerings", "employees", "terms",
    "grades", "class_bands", "student_levels", "programs", "subjects",
    "departments", "planned_enrollments", "rooms", "buildings",
)

# Reference tables whose size does not grow with the enrollment log. They
# are broadcast to the join, but only after a row count confirms they are
# within BROADCAST_ROW_LIMIT; a larger table is left to a shuffled join.
SMALL_TABLES = ("terms", "grades", "class_bands", "student_levels",
                "programs", "subjects", "departments")
BROADCAST_ROW_LIMIT = 100_000

# Row counts of reference tables already checked, by file path.
_checked_rows: dict[str, int] = {}


class Tables:
    """Registrar tables, read from ``<root>/<name>.parquet`` or given as frames.

    ``Tables(spark, "/data/registrar")`` reads Parquet files on first use;
    ``Tables.from_frames(spark, {...})`` wraps DataFrames built in memory.
    Each table is read once per bundle.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)
        self._small: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given")
        return os.path.join(self.root, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self[name]

    def whole_log(self) -> DataFrame:
        """The enrollment log, for a job that shuffles all of it: see ``cut_shuffles_for``."""
        if self.root is not None:
            cut_shuffles_for(self.spark, self.enrollments.count())
        return self.enrollments

    def small(self, name: str) -> DataFrame:
        """A reference table marked for broadcast once its size is checked.

        The row count runs once per table and bundle; on Parquet it is read
        from file footers. A table above the limit is returned unmarked, so
        the planner falls back to a shuffled join.
        """
        if name not in self._small:
            df = self[name]
            key = self.path(name) if self.root is not None and name not in self._given else None
            rows = _checked_rows.get(key) if key else None
            if rows is None:
                rows = df.count()
                if key:
                    _checked_rows[key] = rows
            self._small[name] = F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df
        return self._small[name]


def tables_of(spark: SparkSession, source) -> Tables:
    """Accept a folder path or a ready bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
