"""ledgerline: data-quality repair and BI-mart building on Spark DataFrames.

The package turns messy order-line extracts into trusted, typed tables and a
star schema.  It is organised in layers:

* ``functions`` - Column-expression helpers (parsing, text, calendar, exact
  rounding).  Pure expressions, so everything stays inside whole-stage codegen.
* ``operators`` - generic ``DataFrame -> DataFrame`` operators (profiling,
  repair, checks, deduplication, identity resolution, percentile outliers,
  audit capture).  They know no retail column names.
* ``sources`` - readers and writers: landing extracts, CSV, lookups, write-once
  snapshots, the append-only audit store and the star-mart publisher.
* ``plans`` - the retail configuration and the jobs built from the operators,
  one function of ``(spark, data_dir)`` per published query.
* ``streaming`` - Structured Streaming jobs (audit mirror, extract ingest).
"""

__version__ = "0.1.0"
