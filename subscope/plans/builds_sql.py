"""Reference SQL (DuckDB dialect) for the load and build jobs' returned tables."""

from subscope.plans.product_sql import ACTIVATION_7D_ACCOUNT, PQL_ACCOUNTS
from subscope.plans.revenue_sql import (_MV_CORE, _SUBS, ARR_BRIDGE, ARR_BRIDGE_COMPONENTS,
                                        REVENUE_SLICES)

ACCOUNTS_LOAD = """SELECT account_id, lower(trim(segment)) AS segment, lower(trim(region)) AS region,
       first_seen_date
FROM (SELECT DISTINCT * FROM dim_account)
WHERE lower(trim(segment)) IN ('small', 'mid', 'enterprise')
  AND lower(trim(region)) IN ('us', 'eu', 'apac')"""

SUBSCRIPTIONS_LOAD = """SELECT s.* FROM (SELECT DISTINCT * FROM fact_subscriptions) s
WHERE EXISTS (SELECT 1 FROM dim_account a WHERE a.account_id = s.account_id)
  AND EXISTS (SELECT 1 FROM dim_plan p WHERE p.plan_id = s.plan_id)
  AND s.estimated_monthly_mrr_usd IS NOT NULL AND s.estimated_monthly_mrr_usd >= 0
  AND NOT coalesce(s.cancel_date < s.start_date, false)"""

EVENTS_LOAD = """SELECT event_timestamp, account_id, user_id, lower(trim(event_name)) AS event_name,
       ingested_at, CAST(event_timestamp AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM fact_product_events)
WHERE lower(trim(event_name)) IN ('signup', 'project_create', 'invite_sent', 'file_upload',
                                  'job_run', 'api_call', 'paywall_view', 'subscribe_click')
  AND account_id IS NOT NULL AND user_id IS NOT NULL"""

REVENUE_METRICS_BUILD = ARR_BRIDGE
REVENUE_MART_BUILD = ARR_BRIDGE_COMPONENTS
PRODUCT_METRICS_BUILD = ACTIVATION_7D_ACCOUNT
PRODUCT_MART_BUILD = PQL_ACCOUNTS
REVENUE_SLICES_BUILD = REVENUE_SLICES

# Accepted subscriptions take the place of all of them; the months stay.
CERTIFIED_REVENUE_REFRESH = f"""{_MV_CORE.replace(_SUBS, f"subs AS ({SUBSCRIPTIONS_LOAD})")},
bad AS (SELECT DISTINCT * FROM fact_subscriptions EXCEPT SELECT * FROM subs),
q AS (SELECT month_end_date, count(*) AS n, sum(CAST(coalesce(estimated_monthly_mrr_usd, 0) AS DECIMAL(20,6))) AS usd
      FROM months JOIN bad ON start_date <= month_end_date AND coalesce(cancel_date > month_end_date, true)
      GROUP BY 1),
g AS (SELECT month_end_date, sum(current_month_mrr) AS mrr, sum(new_mrr) AS new, sum(expansion_mrr) AS up,
             sum(contraction_mrr) AS down, sum(churned_mrr) AS gone FROM mv GROUP BY 1)
SELECT month_end_date, CAST(coalesce(mrr, 0) AS DOUBLE) AS mrr, CAST(coalesce(new, 0) AS DOUBLE) AS new_mrr,
       CAST(coalesce(up, 0) AS DOUBLE) AS expansion_mrr, CAST(coalesce(down, 0) AS DOUBLE) AS contraction_mrr,
       CAST(coalesce(gone, 0) AS DOUBLE) AS churned_mrr, coalesce(n, 0) AS quarantined_rows,
       CAST(coalesce(usd, 0) AS DOUBLE) AS quarantined_mrr
FROM months LEFT JOIN g USING (month_end_date) LEFT JOIN q USING (month_end_date)"""
