"""marquee: Spark jobs that merge film catalogues, label films by profit and
model what makes a film profitable.

The package is organised by layer:

* ``marquee.sources``   - readers for the raw tables (declared text schemas,
  CSV or Parquet) and the parser for raw CSV deliveries.
* ``marquee.functions`` - column expressions (JSON fields, text, numbers, dates).
* ``marquee.operators`` - DataFrame operators (global positions, grading,
  quantiles, ROC area, connected components, sketches, feature encoding).
* ``marquee.plans``     - the jobs: each takes a session and table locations and
  returns (or writes) a DataFrame.
* ``marquee.streaming`` - Structured Streaming versions of the delivery jobs.
"""

__version__ = "0.1.0"
