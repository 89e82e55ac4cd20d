"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that need the ledgers as well as other tables read both from that directory, unless `ledger_dir` is set.
Jobs that write take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The .sql file named after a job is an independent reference implementation that the tests compare against.
"""
