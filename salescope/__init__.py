"""salescope: sales analytics on Apache Spark.

Every analysis is a plain function from DataFrame(s) to a lazy DataFrame,
built from Spark's own expressions so that Catalyst can prune columns, push
filters into the Parquet scan and plan partial aggregation.

Sub-packages:

* ``functions`` - shared column expressions: exact money sums, bands, labels.
* ``sources``   - table readers, CSV/JSON/Parquet sinks, export-file loaders,
  incremental loading and ad-hoc SQL.
* ``operators`` - the analyses (overview, trends, categories, customers,
  profit, data quality, approximate and model-based jobs, sample data).
* ``streaming`` - Structured Streaming jobs over payment and load streams.
* ``plans``     - whole jobs that read a folder of tables and run an analysis,
  and the end-to-end report run.
"""

__version__ = "0.1.0"
