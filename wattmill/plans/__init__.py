"""Named jobs that run on a directory of input tables.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame; any other parameters
are keyword arguments with defaults. Jobs that write tables take an `output_dir`, and default to a
temporary directory that lasts for the lifetime of the application.

Each module has a companion `*_sql` module with reference queries in plain DuckDB SQL. The tests
compare the results of the two.
"""
