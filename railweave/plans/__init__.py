"""Built-in queries over a directory of tables. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that also write files take an optional ``out`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, ``sql/`` contains a reference
implementation with the same name, and the tests compare the two.
"""
