"""Stored current-version table (and optionally the monthly summary) with a commit log.

Layout under ``root``, where each write of a table goes to a folder of its own, ``<table>/files=<name>``:

* ``current``, ``details``, ``summary`` - whole tables, written at the start and by compaction, with a folder for each bucket
* ``changes`` - the correction rows that a commit merged
* ``moves`` - what these took from and added to each summary group and diagnosis code
* ``groups`` - the summary groups after each batch, without measures if they are left empty
* ``commits`` - one row per commit: version, last batch, version and files of the whole tables, own files, buckets

The bucket of a row comes from the hash that Spark shuffles its key by. So the tasks that work out a whole table hold whole buckets
and write them as they are.

A commit reads only the buckets of the encounters and groups that it touches, shuffles hardly any others of their rows, writes only
what changed, and its log row last.
Readers open only files that the log names. So a job that dies mid-way leaves files that nobody reads, whatever the next run does. Merging is idempotent, so a batch applied twice (a replay) changes nothing.
"""

from __future__ import annotations

import itertools
import os
import uuid
from dataclasses import astuple, dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from carepulse.operators.corrections import (
    DETAIL_SCHEMA,
    as_records,
    detail_moves,
    groups_after,
    groups_by_step,
    newest_groups,
    successive_versions,
    summarize_details,
    summary_details,
    versions_after,
)
from carepulse.operators.sieve import split_by_keys
from carepulse.operators.versions import latest_version
from carepulse.schema import ENCOUNTER_KEY, RAW_SCHEMA, SUMMARY_KEY, SUMMARY_SCHEMA

ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 10_000
BATCHES_PER_WRITE = 1_000
VERSION = StructField("v", LongType())
BUCKET = StructField("bucket", IntegerType())


@dataclass
class Commit:
    version: int
    last_batch: int | None  # none applied yet
    base: int  # the commit that last wrote whole tables
    files: str
    base_files: str
    key_buckets: int


LOG_COLUMNS = [f.name for f in fields(Commit)]
LOG_SCHEMA = "version bigint, last_batch bigint, base bigint, files string, base_files string, key_buckets int"


def _aligned(buckets: int, tasks: int) -> bool:
    """Whether each shuffle task holds whole buckets, or each bucket whole tasks."""
    return max(buckets, tasks) % min(buckets, tasks) == 0


class CurrentVersionStore:
    """Current-version encounter table kept up to date commit by commit."""

    def __init__(
        self, spark: SparkSession, root: str, keep_summary: bool = False, compact_after: int = 50, buckets: int | None = None
    ):
        self.spark = spark
        self.root = root
        self.keep_summary = keep_summary
        self.compact_after = compact_after
        self._buckets = buckets  # of a new store, by default one for at most 50,000 rows; then those of the log
        self._last: Commit | None = None

    # ------------------------------------------------------------ log

    def _log_rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.root, "commits"))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def last_commit(self) -> Commit | None:
        """The newest logged commit; read once per store object, then kept up to date by its own commits."""
        if self._last is None:
            log = self._log_rows()
            row = None if log is None else log.select(LOG_COLUMNS).orderBy(F.desc("version")).first()
            if row is not None:
                self._last = Commit(*row)
                self._buckets = row["key_buckets"]
        return self._last

    def _log(self, commits: list[Commit]) -> None:
        log = self.spark.createDataFrame([astuple(c) for c in commits], LOG_SCHEMA).coalesce(1)
        log.write.parquet(os.path.join(self.root, "commits"), mode="append")
        self._last = commits[-1]

    def _committed(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise RuntimeError(f"initialize() the store under {self.root} first")
        return commit

    # ------------------------------------------------------------ tables

    def _tasks(self) -> int:
        """Partitions of a shuffle, before small ones are joined."""
        first = self.spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        return int(first or self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, df: DataFrame, files: str, table: str, bucket: Column) -> tuple[DataFrame, Column, int]:
        """Store what a commit adds to ``table``, with the ``bucket`` as a column, and read it back.

        Also a filter for the buckets that it touches, and its number of rows; both are noted as it is written.
        """
        noted = Observation()
        rows = df.withColumn("bucket", bucket).observe(noted, F.count(F.lit(1)).alias("rows"), F.collect_set("bucket").alias("buckets"))
        rows.write.parquet(os.path.join(self.root, table, f"files={files}"))
        return self._read(table, df.schema, [files]), F.col("bucket").isin(noted.get["buckets"]), noted.get["rows"]

    def _write_buckets(self, df: DataFrame, files: str, table: str, bucket: Column) -> DataFrame:
        """Store a whole table, dealt by its key, in a folder for each bucket, and read it back.

        It is only dealt again if its tasks would each hold parts of many buckets.
        """
        rows, tasks = df.withColumn("bucket", bucket), self._tasks()
        if not _aligned(self._buckets, tasks):
            share = F.pmod(F.xxhash64(df.columns[0], F.lit(table)), F.lit(max(1, tasks // self._buckets)))
            rows = rows.repartition("bucket", share)
        rows.write.partitionBy("bucket").parquet(os.path.join(self.root, table, f"files={files}"))
        return self._read(table, df.schema, [files])

    def _read(self, table: str, schema: StructType, files: list[str]) -> DataFrame:
        """What these writes hold of ``table``, with the ``bucket``."""
        base = os.path.join(self.root, table)
        stored = self.spark.read.schema(StructType([*schema.fields, BUCKET])).option("basePath", base)
        return stored.parquet(*[os.path.join(base, f"files={name}") for name in files]).select(*schema.names, "bucket")

    def _bucket(self, *keys: str) -> Column:
        return F.pmod(F.hash(*keys), F.lit(self._buckets)).cast("int")

    def _whole(self, table: str, schema: StructType) -> DataFrame:
        return self._read(table, schema, [self._committed().base_files])

    def _since(self, table: str, schema: StructType) -> DataFrame | None:
        """Rows that commits after the last whole tables have added to ``table``; at most ``compact_after`` folders."""
        commit = self._committed()
        if commit.version == commit.base:
            return None
        files = self._log_rows().where(F.col("version") > commit.base).select("files").collect()
        return self._read(table, schema, sorted({f.files for f in files}))

    def _held(self, whole: str, since: str, schema: StructType, only: Column | None = None) -> DataFrame:
        """A whole table with what came since, of the buckets ``only``."""
        rows, more = self._whole(whole, schema), self._since(since, schema)
        rows = rows if more is None else rows.unionByName(more)
        return (rows if only is None else rows.where(only)).drop("bucket")

    def current(self) -> DataFrame:
        """The current version of every encounter."""
        rows, changes = self._whole("current", RAW_SCHEMA).drop("bucket"), self._since("changes", RAW_SCHEMA)
        if changes is None:
            return rows
        changed, kept = split_by_keys(rows, changes, [ENCOUNTER_KEY])
        return kept.unionByName(latest_version(changed.unionByName(changes.drop("bucket"))))

    def summary(self) -> DataFrame:
        """The monthly summary of the current versions."""
        base = self._whole("summary", SUMMARY_SCHEMA).drop("bucket")
        groups = self._since("groups", StructType([*SUMMARY_SCHEMA.fields, VERSION]))
        if groups is None:
            return base
        refreshed, kept = split_by_keys(base, groups, SUMMARY_KEY)
        return kept.unionByName(newest_groups(refreshed, groups))

    # ------------------------------------------------------------ commits

    def _write_whole(self, current: DataFrame) -> str:
        files = uuid.uuid4().hex
        stored = self._write_buckets(current, files, "current", self._bucket(ENCOUNTER_KEY))
        if self.keep_summary:
            by_group = self._bucket(*SUMMARY_KEY)
            details = self._write_buckets(summary_details(stored), files, "details", by_group)
            self._write_buckets(summarize_details(details), files, "summary", by_group)
        return files

    def initialize(self, raw: DataFrame) -> Commit:
        """Commit version 0 from raw rows, unless a commit exists already."""
        if self.last_commit() is None:
            if self._buckets is None:
                least = min(MAX_BUCKETS, raw.count() // ROWS_PER_BUCKET + 1)
                self._buckets = next(n for n in itertools.count(least) if _aligned(n, self._tasks()))
            files = self._write_whole(latest_version(as_records(raw)))
            self._log([Commit(0, None, 0, files, files, self._buckets)])
        return self._committed()

    def apply(self, changes: DataFrame, last_batch: int) -> Commit:
        """Merge ``changes`` (correction rows) and commit a new version."""
        return self.apply_batches(changes, [last_batch])[-1]

    def apply_batches(self, changes: DataFrame, batches: list[int]) -> list[Commit]:
        """Merge ``changes`` as one commit for each of ``batches``, in this order, written together.

        With one batch all rows belong to it; otherwise ``batch_no`` says to which. The summary groups that
        encounters leave or enter are worked out batch by batch, from the same reading of the stored tables.
        """
        before = self._committed()
        files = uuid.uuid4().hex
        commits, last = [], before.last_batch
        for k, batch in enumerate(batches, start=1):
            last = batch if last is None else max(last, batch)
            commits.append(Commit(before.version + k, last, before.base, files, before.base_files, before.key_buckets))
        first = before.version + 1
        step = F.lit(first) if len(batches) == 1 else F.array_position(F.lit(batches).cast("array<int>"), F.col("batch_no")) + F.lit(first - 1)
        numbered = as_records(changes.withColumn("v", step.cast("bigint")), "v")
        written = self._write(numbered, files, "changes", self._bucket(ENCOUNTER_KEY))
        if self.keep_summary:
            self._refresh(*written, files, single=len(batches) == 1)
        self._log(commits)
        if commits[-1].version - before.base >= self.compact_after:
            self.compact()
        return commits

    def _refresh(self, changes: DataFrame, touched: Column, n: int, files: str, single: bool) -> None:
        """Store how ``changes``, of a ``single`` batch or more, move encounters between summary groups, and these groups after each batch.

        ``changes`` are ``n`` rows, in the buckets ``touched``.
        """
        by_group = self._bucket(*SUMMARY_KEY)
        held, _ = split_by_keys(self._held("current", "changes", RAW_SCHEMA, touched), changes, [ENCOUNTER_KEY], n)
        moves = detail_moves((versions_after if single else successive_versions)(held, changes))
        moves, touched, n = self._write(moves, files, "moves", by_group)
        details, _ = split_by_keys(self._held("details", "moves", DETAIL_SCHEMA, touched), moves, SUMMARY_KEY, n)
        self._write((groups_after if single else groups_by_step)(details, moves), files, "groups", by_group)

    def compact(self) -> Commit:
        """Write whole tables again, so that reading needs no changes from before."""
        commit = self._committed()
        version = commit.version + 1
        files = self._write_whole(self.current())
        self._log([Commit(version, commit.last_batch, version, files, files, commit.key_buckets)])
        return self._committed()


def apply_correction_batches(store: CurrentVersionStore, corrections: DataFrame, batches_per_write: int = BATCHES_PER_WRITE) -> list[Commit]:
    """Apply every batch after the last committed one, in batch order, with a commit for each.

    ``batches_per_write`` batches are written in one job. The result is the same with any number, because
    merging does not depend on order. A restart resumes after the last committed batch.
    """
    commits: list[Commit] = []
    while True:
        last = store.last_commit()
        pending = corrections if last is None or last.last_batch is None else corrections.where(F.col("batch_no") > last.last_batch)
        numbers = [r[0] for r in pending.select("batch_no").distinct().orderBy("batch_no").limit(batches_per_write).collect()]
        if numbers:
            commits += store.apply_batches(pending.where(F.col("batch_no") <= numbers[-1]), numbers)
        if len(numbers) < batches_per_write:
            return commits
