"""Named jobs over the input tables.

Each public job takes ``(spark, data_dir)`` (plus optional output paths and
a ``JobReport``) and returns a DataFrame.  DuckDB SQL constants beside a job
state the same result over the same tables and are used by the tests.
"""
