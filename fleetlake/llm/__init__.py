"""Operators that prepare training text for language models.

Each module holds one operator: functions over DataFrames with its parameters,
and a job of ``(spark, tables_dir)`` that applies it to its whole table.
"""
