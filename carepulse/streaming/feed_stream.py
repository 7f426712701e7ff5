"""Continuous ingest of landed extract files.

The file source of Structured Streaming tracks which files it has handed out
in its checkpoint, so a restarted query neither skips nor repeats a file.
Each micro-batch goes through :class:`carepulse.plans.ingest.FeedIngest`,
which knows the lines it holds: if a batch is replayed after a failure, or all files by a
query with a new checkpoint, nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from carepulse.plans.ingest import FeedIngest
from carepulse.schema import FEED_SCHEMA


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    ingest: FeedIngest,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    landing_format: str = "parquet",
) -> StreamingQuery:
    """Start ingesting files landing in ``landing_dir``.

    ``available_now`` processes what has landed (in as many micro-batches as
    ``files_per_trigger`` implies) and stops; otherwise the query keeps
    running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format(landing_format)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.load(landing_dir)

    def load_batch(batch, _: int) -> None:
        ingest.run(batch)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
