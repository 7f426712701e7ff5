"""Streaming merge of correction batches into the stored current-version table.

Correction batches land as files. Each micro-batch is merged by
:class:`carepulse.plans.state.CurrentVersionStore` (optionally refreshing the
monthly summary for the groups it touches) and committed. Merging is idempotent, so a batch
that is replayed, by a restart or by a query with a new checkpoint, changes nothing.

Corrections are never dropped for lateness: there is no watermark, a stale
correction simply loses to the newer version it meets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.plans.state import CurrentVersionStore
from carepulse.schema import CORRECTION_SCHEMA


def start_corrections_stream(
    spark: SparkSession,
    landing_dir: str,
    store: CurrentVersionStore,
    checkpoint_dir: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging correction files landing in ``landing_dir`` into ``store``.

    The store must be initialised (version 0) before the stream starts.
    """
    reader = spark.readStream.schema(CORRECTION_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.load(landing_dir)

    def merge_batch(batch, _: int) -> None:
        top = batch.agg(F.max("batch_no")).first()[0]
        if top is None:
            return
        store.apply(batch, last_batch=int(top))

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
