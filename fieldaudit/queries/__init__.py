"""Named queries: functions that take ``(spark, folder)`` and read a folder of raw tables.

Each query composes the library's plans and defines the output columns. Queries that write files also
accept an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. Queries that
can be expressed in plain SQL have a ``.sql`` file of the same name in their package, and the tests
compare the results of the two implementations.
"""
