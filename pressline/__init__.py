"""pressline: Spark jobs for crawled news articles, shop revenue and table re-layout.

The package is a set of plain functions from DataFrames to DataFrames, grouped as

* ``functions``  - column expressions (time parsing, link hosts, share sums, sentiment),
* ``sources``    - readers and writers (tables, raw JSON lines, JSON export, key-range reads),
* ``operators``  - the reports and jobs themselves,
* ``plans``      - ready-to-run jobs over a folder of Parquet tables,
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
