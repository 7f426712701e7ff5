"""Spark session settings for running the jobs.

Production clusters bring their own session; :func:`build_session` is the
recommended shape for a new one. It turns on adaptive execution (runtime
coalescing of small shuffle partitions, skew-join splitting and runtime join
choice), keeps the UI off for batch runs and pins the session time zone so
that text stamps parse the same everywhere.

Spark's rank-window group limit stays on: version resolution keeps one row per
``encounter_id`` in every task before the shuffle, so even an encounter id
holding a large share of all rows reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "carepulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition of the
    largest stage fits comfortably in executor memory (roughly 128-256 MB of
    shuffle data each); adaptive execution then merges the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
