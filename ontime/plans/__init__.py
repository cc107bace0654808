"""Ready-made jobs: each reads a folder of stored tables and returns one DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs that also write tables put them
in a fresh folder under the session's checkpoint folder and return what they
read back.  A job's ``*_SQL`` constant, where present, states the same result
in plain SQL over views named after the tables; the test suite runs it with
DuckDB and compares.
"""
