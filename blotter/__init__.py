"""Incident analytics on Spark DataFrames.

The library turns a city's incident reports and its offence-code table into
profiles, join audits and spatial summaries.  Every operator is a function from
DataFrames to a lazy DataFrame built from Spark's own expressions, so Catalyst
plans the work and nothing is collected on the driver unless a function says so.

Modules:

* ``blotter.functions`` - column expressions (code keys, geodesy, feed parsing).
* ``blotter.sources`` - readers for the typed tables, the raw CSV drop and the code table.
* ``blotter.operators`` - joins on the skewed code key, profiling, spatial
  summaries, revisions, set operations, approximations, clustering and file round trips.
* ``blotter.plans`` - the named analyses, each a function of (spark, table folder).
* ``blotter.streaming`` - Structured Streaming jobs over a landing folder of CSV files.
"""

__version__ = "0.1.0"
