"""agrolake: farm, market, climate and sensor analytics on Spark.

The package is organised by role:

* ``sources``   — readers for the raw inputs (lake tables, crop CSV files, the keyed climate
  document, NDJSON field logs, topics).
* ``sinks``     — writers for lake layers, topics, archives and reports.
* ``functions`` — column-level helpers (strict numerals, strict JSON decoding, rule lists).
* ``operators`` — DataFrame-to-DataFrame transformations, one module per domain.
* ``plans``     — whole batch jobs built from operators, with their writes and gates.
* ``streaming`` — Structured Streaming jobs for the sensor and field alert flows.
* ``queries``   — named jobs that read a folder of tables and return one DataFrame each.

Every operator is a pure function of DataFrames and Columns; I/O lives in sources, sinks and
plans, and the clock (``run_ts``, ``today``) is always a parameter.
"""

__version__ = "0.1.0"
