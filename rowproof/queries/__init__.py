"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The queries apply the operators and jobs to the tables described in ``tables``. A query that runs a job writes to
a new directory under ``spark.checkpoint.dir``; call the job directly to choose the output path. Each ``..._sql``
module implements the corresponding module's queries in plain DuckDB SQL, as a reference for the tests.
"""
