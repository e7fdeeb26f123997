"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``job(spark, folder, **params) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily.  Jobs that also write tables
(quarantines, staged copies, exports, re-laid tables) write them under the session's
shared work folder and return what they wrote, read back.
"""
