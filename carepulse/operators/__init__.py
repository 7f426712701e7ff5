"""DataFrame -> DataFrame building blocks: versions, summary, quality, report, checks, corrections."""
