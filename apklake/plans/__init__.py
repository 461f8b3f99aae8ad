"""Ready-to-run jobs over a directory of the service's tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. It passes input tables and fixed parameters, such as
search terms, to the library function that implements it. Plans that also write tables, envelopes or models save them
to ``out_dir``, which defaults to a new directory under ``spark.apklake.outputDir`` or else ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, ``sql/<plan>.sql`` holds the reference query that the plan is tested against.
"""
