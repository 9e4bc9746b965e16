"""Entry points for every table, report and job. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables listed in `joblake.schemas.INPUT_SCHEMAS`; a query reads only those it needs.
Queries that run a job write to a new scratch directory. To persist a job's output, call it from `joblake.jobs`,
`joblake.streaming` or `joblake.learning` with your own output directory.
"""
