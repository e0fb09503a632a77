"""Tables that running jobs keep: upserted by key, partitioned by day, compacted in between.

A table is a folder with three parts, all ordinary Parquet:

* ``batches/batch_id=N/<day>=...``: what each micro-batch wrote.  A replayed batch replaces its own
  folder, so nothing is added twice.
* ``days/rewrite=R/<day>=...``: days as compaction rewrote them, one row per key.
* ``versions/version=V``: for every day the rewrite that holds it once all batches up to ``V`` are
  merged.  A version is one small file, so readers switch to it at once or not at all.

Readers take the newest version and the batches after it, and keep the best row of each key.  A job
that dies while it compacts leaves files that no version names, and the version before stays valid.
Replaced files stay for one more version, so readers that began earlier can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopstream.storage import remove_folder
from shopstream.streaming.sinks import BATCH_COL, read_parquet_or_empty

#: Batches of one run of a job.  A job started anew on the same table counts on from the next multiple.
RUN = 1 << 32

_VERSIONS = StructType([StructField("version", LongType()), StructField("day", StringType()), StructField("rewrite", StringType())])


@dataclass(frozen=True)
class Version:
    """Which rewrite holds each day, with all batches up to ``number`` merged."""

    number: int
    days: dict[str | None, str]


@dataclass
class StoredTable:
    """``order`` ranks the rows of one key; the first row wins.  ``day`` is the partition column."""

    path: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    day: str
    _written: set[str] = field(default_factory=set)
    _replaced: set[str] = field(default_factory=set)

    def _read(self, spark: SparkSession, part: str, name: str, kind) -> DataFrame:
        return read_parquet_or_empty(spark, StructType([*self.schema.fields, StructField(name, kind)]), f"{self.path}/{part}")

    def version(self, spark: SparkSession, as_of: int | None = None) -> Version:
        """The newest version; with ``as_of``, the newest that holds no later batch."""
        rows = read_parquet_or_empty(spark, _VERSIONS, f"{self.path}/versions")
        if as_of is not None:
            rows = rows.where(F.col("version") <= as_of)
        newest = rows.agg(F.max("version")).first()[0]
        if newest is None:
            return Version(-1, {})
        found = rows.where(F.col("version") == newest).collect()
        return Version(newest, {r.day: r.rewrite for r in found if r.rewrite is not None})

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch written or merged; -1 for a new table."""
        written = self._read(spark, "batches", BATCH_COL, LongType()).agg(F.max(BATCH_COL)).first()[0]
        return max(self.version(spark).number, -1 if written is None else written)

    def write_batch(self, df: DataFrame, batch: int) -> None:
        """Write one batch; writing it again changes nothing."""
        folder = f"{self.path}/batches/{BATCH_COL}={int(batch)}"
        df.select(self.schema.names).write.mode("overwrite").partitionBy(self.day).parquet(folder)
        self._written.add(folder)

    def read_batch(self, spark: SparkSession, batch: int) -> DataFrame:
        """The rows of one batch as written."""
        return read_parquet_or_empty(spark, self.schema, f"{self.path}/batches/{BATCH_COL}={int(batch)}")

    def _in_days(self, days: Iterable[str | None]) -> Column:
        days = list(days)
        named = F.col(self.day).isin([d for d in days if d is not None])
        return named | F.col(self.day).isNull() if None in days else named

    def _merged(self, spark: SparkSession, version: Version, days: Iterable[str | None] | None = None) -> DataFrame:
        """Rows of the rewritten days.  Both columns of the filter are folders, so no others are read."""
        rewrites: dict[str, list[str | None]] = {}
        for day, rewrite in version.days.items():
            if days is None or day in days:
                rewrites.setdefault(rewrite, []).append(day)
        wanted = [(F.col("rewrite") == r) & self._in_days(held) for r, held in rewrites.items()]
        return self._read(spark, "days", "rewrite", StringType()).where(reduce(Column.__or__, wanted, F.lit(False)))

    def _recent(self, spark: SparkSession, version: Version, as_of: int | None) -> DataFrame:
        rows = self._read(spark, "batches", BATCH_COL, LongType()).where(F.col(BATCH_COL) > version.number)
        return rows if as_of is None else rows.where(F.col(BATCH_COL) <= as_of)

    def _best(self, rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order))
        return rows.select(*self.schema.names, place.alias("_place")).where("_place = 1").drop("_place")

    def read(self, spark: SparkSession, days: Iterable[str | None] | None = None, as_of: int | None = None) -> DataFrame:
        """The best row of every key, of all days or some; ``as_of`` gives the table as it was after
        that batch.  Of merged days only those asked for are read.  A key may have moved to another
        day since, so batches that aren't merged yet are read whole, unless the day is part of the key."""
        version, days = self.version(spark, as_of), None if days is None else set(days)
        recent = self._recent(spark, version, as_of)
        if days is not None and self.day in self.keys:
            recent = recent.where(self._in_days(days))
        rows = self._best(self._merged(spark, version, days).select(self.schema.names).unionByName(recent.select(self.schema.names)))
        return rows if days is None else rows.where(self._in_days(days))

    def _days_of(self, spark: SparkSession, version: Version, rows: DataFrame) -> set[str | None]:
        """The days of ``rows``, and those on which earlier rows with the same keys are held."""
        found = rows.select(self.day).distinct()
        if self.day not in self.keys:
            held = self._merged(spark, version).join(rows.select(*self.keys).distinct(), list(self.keys), "left_semi")
            found = found.union(held.select(self.day).distinct())
        return {r[0] for r in found.distinct().collect()}

    def touched_days(self, spark: SparkSession, rows: DataFrame) -> set[str | None]:
        """The days whose contents may change when ``rows`` are written."""
        version = self.version(spark)
        days = self._days_of(spark, version, rows)
        if self.day not in self.keys:
            recent = self._recent(spark, version, None).join(rows.select(*self.keys).distinct(), list(self.keys), "left_semi")
            days |= {r[0] for r in recent.select(self.day).distinct().collect()}
        return days

    def compact(self, spark: SparkSession, through: int) -> Version:
        """Merge all batches up to ``through`` and publish the result as a new version.  Only days that
        these batches touch are written anew.  Readers see the same rows before and after."""
        before = self.version(spark)
        if through <= before.number:
            return before
        recent = self._recent(spark, before, through)
        days, rewrite = self._days_of(spark, before, recent), uuid.uuid4().hex
        rows = self._merged(spark, before, days).select(self.schema.names).unionByName(recent.select(self.schema.names))
        folder = f"{self.path}/days/rewrite={rewrite}"
        self._best(rows).hint("rebalance", self.day).write.partitionBy(self.day).parquet(folder)
        self._written.add(folder)
        written = self._read(spark, "days", "rewrite", StringType()).where(F.col("rewrite") == rewrite)
        held = {day: name for day, name in before.days.items() if day not in days}
        held |= {r[0]: rewrite for r in written.select(self.day).distinct().collect()}
        self._publish(spark, Version(through, held))
        self._clean_up(spark, before, held, through)
        return Version(through, held)

    def _publish(self, spark: SparkSession, version: Version) -> None:
        rows = list(version.days.items()) or [(None, None)]
        spark.createDataFrame(rows, "day string, rewrite string").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/versions/version={version.number}")

    def _clean_up(self, spark: SparkSession, before: Version, held: dict[str | None, str], through: int) -> None:
        """Remove what the version before the last no longer needed, as far as this run wrote it."""
        for folder in self._replaced:
            remove_folder(spark, folder)
        self._written -= self._replaced
        unused = {f"{self.path}/days/rewrite={r}" for r in set(before.days.values()) - set(held.values())}
        merged = {f for f in self._written if f"/{BATCH_COL}=" in f and int(f.rsplit("=", 1)[1]) <= through}
        self._replaced = (unused & self._written) | merged

    def day_files(self, spark: SparkSession, version: Version, through: int) -> DataFrame:
        """``day, rows, files``: what a reader of ``version`` finds on each day, with the batches after
        it up to ``through``."""
        parts = [p for p in (self._merged(spark, version), self._recent(spark, version, through)) if p.inputFiles()]
        if not parts:
            return spark.createDataFrame([], "day string, rows long, files long")
        rows = [p.select(F.col(self.day).alias("day"), F.col("_metadata.file_path").alias("file")) for p in parts]
        return reduce(DataFrame.unionByName, rows).groupBy("day").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
