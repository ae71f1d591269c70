"""Subscription analytics on Spark DataFrames.

Recurring revenue (MRR, ARR), month-over-month movements, retention, plan
mix, product activation and product-qualified leads, billing, sales and
support reports, data-quality checks and table loading, all expressed as
lazy DataFrame transformations so that Catalyst can prune, push down and
plan them for a cluster.

Sub-packages:

* ``sources``   - declared schemas, table readers, loaders with quarantine,
                  and writers for the metric tables.
* ``functions`` - column expressions shared by the operators (money,
                  rounding, hashing, spelling normalisation, months).
* ``operators`` - the metrics themselves, each a function of DataFrames.
* ``plans``     - end-to-end jobs: read the tables under a folder, run the
                  operators with their parameters, and write results.
* ``streaming`` - Structured Streaming forms of the event jobs.
"""

__version__ = "0.1.0"
