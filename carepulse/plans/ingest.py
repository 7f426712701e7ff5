"""Loading landed extract lines into the raw encounter table, each line once.

Layout under ``root``:

* ``raw/load=<id>/``        - appended raw rows: the seven typed record fields
                              plus record_id, source_file and line_no
* ``quarantine/load=<id>/`` - refused lines with their raw text and reasons
* ``repaired/load=<id>/``   - lines taken out of quarantine again, with the fields that were rewritten
* ``loads/load=<id>/``      - the source files a load covered (the load log)

A load writes its raw and quarantine folders first and its log entry last.
Readers take only logged loads, so a load that died half-way is invisible and
its lines are simply loaded again by the next run; lines that a logged load
holds are skipped, so a rerun loads each line once.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.schema import RAW_COLUMNS, RAW_SCHEMA
from carepulse.sources.landing import refused, typed_valid, with_reasons, with_repairs

RAW_LOAD_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
FEED_OUTPUT_COLUMNS = ("record_id",) + RAW_COLUMNS + ("source_file", "line_no")

MAX_LOADS_NAMED = 1_000


def new_load_id() -> str:
    return "L" + time.strftime("%Y%m%d%H%M%S", time.gmtime()) + uuid.uuid4().hex[:8]


class FeedIngest:
    """Raw encounter table fed from landed extract lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _dir(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self._dir(table)).parquet(self._dir(table))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _committed(self, table: str) -> DataFrame | None:
        """Rows of ``table`` that belong to logged loads."""
        rows, log = self._read(table), self._read("loads")
        return None if rows is None or log is None else rows.join(log.select("load").distinct(), "load", "left_semi")

    def raw_rows(self) -> DataFrame:
        """All committed raw rows with lineage columns (null for rows not from the feed)."""
        rows = self._committed("raw")
        return self.spark.createDataFrame([], RAW_LOAD_SCHEMA) if rows is None else rows.select(*RAW_LOAD_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Refused lines with their text and reasons, but for those repaired since."""
        rows = self._committed("quarantine")
        if rows is None:
            text = ", ".join(f"{c} string" for c in RAW_COLUMNS)
            return self.spark.createDataFrame([], f"record_id bigint, source_file string, line_no bigint, {text}, reasons string")
        return rows.drop("load").join(self.repaired().select("record_id"), "record_id", "left_anti")

    def repaired(self) -> DataFrame:
        """Lines that :meth:`repair` loaded, typed, with the rewritten fields in ``repairs``."""
        rows = self._committed("repaired")
        schema = T.StructType([*RAW_LOAD_SCHEMA.fields, T.StructField("repairs", T.StringType())])
        found = self.spark.createDataFrame([], schema) if rows is None else rows
        return found.select(*FEED_OUTPUT_COLUMNS, "repairs")

    def repair(self) -> str | None:
        """Load the quarantined lines that are valid once known foreign forms are rewritten; returns the load id.

        The other lines stay in quarantine. Returns ``None`` when no line can be repaired.
        """
        load_id = new_load_id()
        mended = typed_valid(with_reasons(with_repairs(self.quarantine())).where("repairs <> ''"), "repairs")
        path = os.path.join(self._dir("repaired"), f"load={load_id}")
        mended.write.mode("overwrite").parquet(path)
        mended = self.spark.read.schema(mended.schema).parquet(path)
        if mended.isEmpty():
            return None
        mended.drop("repairs").write.mode("overwrite").parquet(os.path.join(self._dir("raw"), f"load={load_id}"))
        self._commit(load_id, mended.select("source_file").distinct())
        return load_id

    def _commit(self, load_id: str, files: DataFrame) -> None:
        """Log a load: its source files plus one marker row (null file), so every load has a row."""
        marker = self.spark.createDataFrame([(None,)], "source_file string")
        entries = files.select("source_file").unionByName(marker)
        entries.write.mode("overwrite").parquet(os.path.join(self._dir("loads"), f"load={load_id}"))

    def append_rows(self, rows: DataFrame, load_id: str | None = None) -> str:
        """Append raw rows that did not come through the feed (for example an existing table)."""
        load_id = load_id or new_load_id()
        out = rows.select(
            *RAW_COLUMNS,
            F.lit(None).cast("bigint").alias("record_id"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
        )
        out.write.mode("overwrite").parquet(os.path.join(self._dir("raw"), f"load={load_id}"))
        self._commit(load_id, self.spark.createDataFrame([], "source_file string"))
        return load_id

    def known_lines(self, feed: DataFrame) -> DataFrame:
        """Ids of the lines stored or quarantined by earlier loads that share a source file with ``feed``.

        A line keeps its file, so no other load can hold it. The log names these loads, and only their folders are
        read, unless there are very many of them.
        """
        log = self._read("loads")
        if log is None:
            return self.spark.createDataFrame([], "record_id bigint")
        files = feed.select(F.col("source_file").alias("file")).distinct()
        sharing = log.join(files, log["source_file"].eqNullSafe(files["file"]), "left_semi").select("load").distinct()
        loads = [r["load"] for r in sharing.limit(MAX_LOADS_NAMED + 1).collect()]
        found = self.spark.createDataFrame([], "record_id bigint")
        for table in ("raw", "quarantine"):
            rows = self._read(table) if loads else None
            if rows is not None:
                named = rows.where(F.col("load").isin(loads)) if len(loads) <= MAX_LOADS_NAMED else rows.join(sharing, "load", "left_semi")
                found = found.unionByName(named.select("record_id"))
        return found

    def run(self, feed: DataFrame) -> str | None:
        """Validate the lines of ``feed`` that no load holds yet and append them; returns the load id.

        Lines are told apart by their ``record_id``, so the rest of a file that landed in parts is loaded
        when it arrives. Returns ``None`` when all lines are stored or quarantined already.
        """
        load_id = new_load_id()
        pending = feed.join(self.known_lines(feed), "record_id", "left_anti")
        # Judged once and kept for the writes below; recomputed from the
        # landed files if an executor holding part of it is lost.
        checked = with_reasons(pending).persist()
        try:
            if checked.isEmpty():
                return None
            typed_valid(checked).write.mode("overwrite").parquet(os.path.join(self._dir("raw"), f"load={load_id}"))
            refused(checked).write.mode("overwrite").parquet(os.path.join(self._dir("quarantine"), f"load={load_id}"))
            self._commit(load_id, checked.select("source_file").distinct())
        finally:
            checked.unpersist()
        return load_id
