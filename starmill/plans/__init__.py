"""Domain jobs. Each module holds pure DataFrame functions, the jobs that
read a folder of tables and call them, and reference SQL (DuckDB dialect,
tables registered as views under their names) for the results that SQL can
state exactly."""
