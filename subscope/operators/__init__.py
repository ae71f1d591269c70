"""The metrics and checks, each a function of DataFrames returning a lazy DataFrame.

* ``snapshot``  - calendars and month-end MRR snapshots
* ``movements`` - month-over-month MRR movements
* ``revenue``   - ARR bridge, NRR, GRR, plan mix, slices, bands, point in time
* ``product``   - signup, activation, PQL, funnel, active users, top accounts
* ``business``  - billing, usage, sales and support reports
* ``churn``     - usage-drop warnings and a learned churn-risk score
* ``quality``   - data-quality checks
* ``prepare``   - pricing, day and month expansion, keyed buckets and samples, dense ids
"""
