"""starmill: turn raw logs, catalogs and operational tables into checked,
partitioned analytical tables with Spark, and answer questions over them.

The package is organised by layer:

* ``starmill.functions`` -- column expressions (time parts, keys, text).
* ``starmill.operators`` -- reusable DataFrame operators (keyed loads,
  surrogate keys, top-k, skew-safe suffix counts, quality checks).
* ``starmill.sources`` -- readers and writers for the supported formats.
* ``starmill.plans`` -- the domain jobs: music star schema, clickstream,
  film-rental warehouse and OLAP, star-schema benchmark, bike trips, web
  logs, text, and data-quality reports.
* ``starmill.streaming`` -- Structured Streaming versions of the loads.

Every job is a function from DataFrames to a DataFrame; only readers,
writers and quality gates run Spark actions.
"""

__version__ = "0.1.0"
