"""carepulse: patient-visit analytics on Spark.

Versioned encounter records go in; the latest version of each encounter, a
monthly summary per patient, facility and month, quality flags, a cleaned and
a flagged split, table checks and a run report come out. Everything is built
from DataFrame and Spark SQL operations so that Catalyst plans the work and it
scales out with the cluster.

Layout:

* ``sources``   - table readers, the landed-feed parser, JDBC, the sample
                  generator, stored tables and sinks.
* ``functions`` - column expressions (ordering, labels, formatting, indexing).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs and queries taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs for landed files and corrections.
"""

from carepulse.schema import (
    FEED_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    VISIT_SUMMARY_SCHEMA,
)

__all__ = [
    "FEED_COLUMNS",
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "SUMMARY_KEY",
    "SUMMARY_SCHEMA",
    "VISIT_SUMMARY_SCHEMA",
]
