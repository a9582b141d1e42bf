"""Runnable jobs. Each takes ``(spark, tables_dir)`` plus keyword settings and
returns a DataFrame of what it computed or stored."""
