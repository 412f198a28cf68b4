"""Ready-to-run jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<name>.parquet``), applies the operators with their default parameters and
returns the result ``DataFrame`` without running it.
"""
