"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return the result.

``data_dir`` contains the Parquet tables ``train_steps``, ``test_steps``, ``step_feed``,
``train_lines`` and ``test_lines``. Jobs run from this package write to a scratch folder; use
``firsttry.plans`` to persist their output.

When a result can be expressed in SQL, a ``<FUNCTION_NAME>_SQL`` constant holds the equivalent
DuckDB query over views of those tables. The tests compare the Spark and DuckDB results.
"""
