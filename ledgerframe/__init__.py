"""ledgerframe: Spark-native analytics over retail invoice lines.

The library reads invoice lines from Parquet, JSON documents or uploaded
spreadsheet workbooks, conforms them to one eight-column schema, appends them
to a persistent line store and answers sales questions as lazy, composable
DataFrame operators.  Every operator takes and returns a ``DataFrame``; the
Spark driver sees only counts and small lists.

Layout:

* ``ledgerframe.schema``     -- the line schema and the schemas of raw inputs
* ``ledgerframe.functions``  -- column expressions (money, dates, cell typing)
* ``ledgerframe.sources``    -- readers: stored lines, workbooks, sheet rows
* ``ledgerframe.operators``  -- the business queries, one module per topic
* ``ledgerframe.plans``      -- write jobs: imports, stores, merges, exports
* ``ledgerframe.streaming``  -- incremental versions over an arriving stream
* ``ledgerframe.jobs``       -- batch entry points taking (spark, base_dir)
"""

__version__ = "0.1.0"
