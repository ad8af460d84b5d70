"""Jobs: each reads the planning tables from a data folder and returns its result table.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs that
must persist results write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
