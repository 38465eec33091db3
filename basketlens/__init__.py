"""basketlens: sales, margin, geography and pricing analytics for an e-shop, built on Spark.

The package is organised by concern:

* ``sources``   - readers for the raw exports and shop tables, and the writers that
                  persist results (replace loads, partitioned facts, incremental merges).
* ``functions`` - column expressions: number parsing, money rounding, postal codes,
                  geocoder answers, name normalisation, surrogate keys.
* ``operators`` - DataFrame-in, DataFrame-out steps: cleaning, geo enrichment,
                  reports, data-quality audits, warehouse loading and pricing.
* ``plans``     - named queries and batch jobs that wire tables to operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
