"""Input tables, the landed-feed parser, JDBC, the sample generator, stored tables and sinks."""
