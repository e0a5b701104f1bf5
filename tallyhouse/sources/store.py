"""Writable warehouse tables kept in a folder.

Parquet cannot be overwritten while it is being read, and there is no
row-level MERGE on plain parquet. So a table that is rewritten (silver,
gold, the watermark table) is kept as immutable versions: a write goes to a
fresh version folder, and only after it succeeded is a pointer record
appended to the table's log. Readers follow the newest pointer. A write that
dies half way leaves an unreferenced folder and the table unchanged.

A table that loads merge into is kept in buckets of its key. A merge writes only
the buckets that hold keys of its source and points to the others where they are.

Append-style tables (raw layers, rejects) are partitioned by batch and
written with dynamic partition overwrite, so repeating a batch replaces its
partition instead of adding rows twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version bigint, location string, part int"
WHOLE, COLUMNS = -1, -2  # parts that are no bucket: a table in one piece; an empty file that carries the columns
SLICES = 8  # tasks that may share the writing of one bucket


class TableStore:
    """Tables under the folder ``root``.

    ``buckets`` is the number of buckets of merged tables. Choose it once for a
    warehouse, so that a bucket holds a few gigabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    # -- versioned tables -------------------------------------------------
    def _log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def locations(self, name: str) -> dict[int, str]:
        """Folder of the newest committed version of each part; empty for an unknown table."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(self._log_dir(name))
        except AnalysisException:
            return {}
        newest = log.groupBy("part").agg(F.max("version").alias("version"), F.max_by("location", "version").alias("at"))
        rows = {r.part: r for r in newest.collect()}  # at most one row per bucket
        whole = rows.pop(WHOLE, None)
        # Buckets from before the table was last replaced hold rows that it no longer has.
        later = {part: r["at"] for part, r in rows.items() if whole is None or r.version > whole.version}
        return later or ({WHOLE: whole["at"]} if whole else {})

    def exists(self, name: str) -> bool:
        return bool(self.locations(name))

    def read(self, name: str, parts: Sequence[int] | None = None) -> DataFrame:
        """The table's rows, or only those of some ``parts``."""
        found = self.locations(name)
        if parts is not None and COLUMNS in found:
            found = {p: at for p, at in found.items() if p == COLUMNS or p in parts}
        if not found:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(*set(found.values()))

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        found = self.locations(name)
        return self.spark.read.parquet(*set(found.values())) if found else default

    def _commit(self, name: str, version: int, parts: dict[int, str]) -> None:
        """Point the table to new parts, all at once: they are one file of the log."""
        rows = [(version, location, part) for part, location in parts.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log_dir(name))

    def merge(self, name: str, key: str, source: DataFrame, initial: DataFrame,
              merged: Callable[[DataFrame], DataFrame]) -> None:
        """Merge into a table kept in buckets of ``key``.

        ``merged`` gets the table's rows in the buckets that hold keys of
        ``source`` and returns what these buckets hold from now on.
        """
        bucket = F.pmod(F.hash(key), F.lit(self.buckets))
        touched = lambda: [r[0] for r in source.select(bucket).distinct().collect()]  # at most all bucket numbers
        self.rewrite(name, bucket, touched, initial, merged, key)

    def rewrite(self, name: str, part: Column, touched: Callable[[], list[int]], initial: DataFrame,
                changed: Callable[[DataFrame], DataFrame], key: str, sort_within: Sequence[str] = (), **options) -> list[int]:
        """Rewrite some parts of a table, given by the number ``part`` of each row, and leave the others where they are.

        ``changed`` gets the rows of the parts in ``touched()`` and returns all
        rows that these parts hold from now on. The first time it gets ``initial``,
        or the table in one piece if there is one, and all parts are written.
        Returns the parts written. Rows of one part are shared among tasks by ``key``.
        """
        version = time.time_ns()
        loc = f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"
        there, parts = self.locations(name), {}
        if COLUMNS in there:
            numbers = touched()
            target = self.read(name, numbers)
            parts = {b: there[COLUMNS] for b in numbers if b in there}  # a part that lost its last row stays empty
        else:
            target = self.read_or(name, initial)
        rows = changed(target)
        if COLUMNS not in there:
            parts[COLUMNS] = f"{loc}-columns"
            self.spark.createDataFrame([], rows.schema).write.parquet(parts[COLUMNS])
        rows = rows.withColumn("bucket", part).repartition("bucket", F.pmod(F.xxhash64(key), F.lit(SLICES)))
        if sort_within:
            rows = rows.sortWithinPartitions("bucket", *sort_within)
        rows.write.mode("errorifexists").options(**options).partitionBy("bucket").parquet(loc)
        written = self.spark.read.schema(rows.schema).parquet(loc).select("bucket").distinct().collect()
        parts |= {r.bucket: f"{loc}/bucket={r.bucket}" for r in written}
        self._commit(name, version, parts)
        return sorted(p for p in parts if p >= 0)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the table's new version and switch the table to it."""
        version = time.time_ns()
        loc = f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"
        out = df
        if partition_by:  # by range, so a large partition is shared by several tasks
            out = out.repartitionByRange(*partition_by, *(sort_within or []))
        if sort_within:
            out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(loc)
        self._commit(name, version, {WHOLE: loc})
        return loc

    # -- step checkpoints ---------------------------------------------------
    def _steps_dir(self) -> str:
        return f"{self.root}/_steps"

    def done_steps(self, run_key: str) -> set[str]:
        """Steps of run ``run_key`` that finished in an earlier attempt."""
        try:
            log = self.spark.read.schema("run_key string, step string").json(self._steps_dir())
        except AnalysisException:
            return set()
        return {r[0] for r in log.where(F.col("run_key") == run_key).select("step").distinct().collect()}

    def mark_step(self, run_key: str, step: str) -> None:
        self.spark.createDataFrame([(run_key, step)], "run_key string, step string").coalesce(1).write.mode(
            "append").json(self._steps_dir())

    # -- batch-partitioned tables -----------------------------------------
    def batch_path(self, name: str) -> str:
        return f"{self.root}/{name}/batches"

    def write_batches(self, name: str, df: DataFrame, batch_col: str, fmt: str = "parquet", gather: bool = True,
                      **options) -> None:
        """Write rows into one partition per value of ``batch_col``; a
        repeated batch replaces its own partition and no other. ``gather``
        brings each batch's rows to one task, for one file per batch; leave
        it off for large batches."""
        (
            (df.repartition(batch_col) if gather else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**options)
            .partitionBy(batch_col)
            .format(fmt)
            .save(self.batch_path(name))
        )

    def read_batches(self, name: str, schema: str | None = None, fmt: str = "parquet", **options) -> DataFrame | None:
        reader = self.spark.read.format(fmt).options(**options)
        if schema:
            reader = reader.schema(schema)
        try:
            return reader.load(self.batch_path(name))
        except AnalysisException:
            return None
