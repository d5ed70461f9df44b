"""Runnable jobs: each reads its inputs, applies plans, writes its outputs and returns its result.

A job is called as `job(spark, source)`; see `atalaya.sources.tables` for supported `source` values. Jobs
that write data also take an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`.
All other parameters are keyword arguments, exposed as command-line options.
"""
