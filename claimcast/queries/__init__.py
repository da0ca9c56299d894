"""Predefined queries, each taking a Spark session and a directory of Parquet tables.

The tables are ``train_claims`` (labelled), ``test_claims`` (unlabelled), ``csv_lines`` (raw CSV
files), ``claim_feed`` and ``loss_feed`` (messages), and ``saved_linear`` and ``saved_trees`` (the
production models). Queries that write output use a new directory under ``spark.checkpoint.dir``;
call the underlying job directly to choose the output path.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
DuckDB reference implementation. The tests compare each query against it.
"""
