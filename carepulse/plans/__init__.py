"""Runnable jobs and queries. Every query function takes ``(spark, data_dir)``."""
