"""Predefined queries, each a function `(spark, inputs) -> DataFrame`.

`inputs` is either a landing directory path or a `Landing`. A `Landing` can also specify a symbol
filter and an existing lake from which to read layers, models and reports.

Analytical queries return a lazy plan. Queries that wrap a job run it eagerly against a new scratch
lake under `spark.checkpoint.dir` and return its stored output. To persist a lake between runs,
call the jobs in `tapelake.plans` and `tapelake.streaming` or use the CLI.
"""
