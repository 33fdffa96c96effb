"""End-to-end queries and jobs that read an input location and return a result.

Each is a function of `(spark, location, settings)`. Jobs that write tables also take an
`output` folder, which defaults to a new folder under `spark.checkpoint.dir`.
"""
