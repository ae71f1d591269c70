"""Reference SQL (DuckDB dialect) for the table-preparation jobs, used to test them."""

from subscope.plans.checks_sql import _PRICE

PRICE_SUBSCRIPTIONS = f"""SELECT s.account_id, s.plan_id, s.start_date, s.cancel_date, s.seats_committed,
       s.monthly_commit_units, s.estimated_monthly_mrr_usd,
       CAST(round({_PRICE}, 2) AS DOUBLE) AS priced_mrr_usd
FROM (SELECT DISTINCT * FROM fact_subscriptions) s LEFT JOIN dim_plan p USING (plan_id)"""

ACTIVE_DAYS = """WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-10-01', DATE '2025-12-31',
                                                        INTERVAL 1 DAY)) AS DATE) AS day)
SELECT DISTINCT s.account_id, s.plan_id, d.day FROM fact_subscriptions s JOIN d
  ON d.day >= s.start_date AND d.day <= coalesce(s.cancel_date, DATE '2025-12-31')"""

INVOICE_SCHEDULE = """WITH s AS (SELECT DISTINCT * FROM fact_subscriptions),
span AS (SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo,
                greatest(CAST(date_trunc('month', max(cancel_date)) AS DATE), DATE '2025-12-01') AS hi
         FROM s),
m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT m.m AS invoice_month, s.account_id, s.plan_id,
       CAST(round(CAST(s.estimated_monthly_mrr_usd AS DECIMAL(20,6)), 2) AS DOUBLE) AS invoice_amount_usd,
       0.0 AS credit_amount_usd
FROM s JOIN m ON m.m >= CAST(date_trunc('month', s.start_date) AS DATE)
             AND m.m <= coalesce(CAST(date_trunc('month', s.cancel_date) AS DATE), DATE '2025-12-01')"""


def _u(key: str, salt: str) -> str:
    return (f"((('0x' || substr(md5({key} || ':{salt}'), 1, 15))::BIGINT % 10000) / 10000.0)")


ASSIGN_BUCKETS = f"""SELECT account_id,
       CASE WHEN {_u('account_id', 'exp_onboarding')} < 0.5 THEN 'control'
            WHEN {_u('account_id', 'exp_onboarding')} < 0.75 THEN 'variant_a'
            ELSE 'variant_b' END AS bucket
FROM (SELECT DISTINCT account_id FROM dim_account)"""

KEYED_SAMPLE = f"""SELECT account_id, segment, region, first_seen_date
FROM (SELECT DISTINCT * FROM dim_account) WHERE {_u('account_id', 'sample')} < 0.1"""

ASSIGN_DENSE_IDS = """SELECT user_id, CAST(row_number() OVER (ORDER BY c, user_id) AS BIGINT) AS user_key
FROM (SELECT user_id, min(created_date) AS c FROM dim_user GROUP BY 1)"""

USAGE_DAILY_DENSE = """WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-10-01', DATE '2025-12-31',
                                                        INTERVAL 1 DAY)) AS DATE) AS day),
act AS (SELECT DISTINCT s.account_id, d.day FROM fact_subscriptions s JOIN d
          ON d.day >= s.start_date AND (s.cancel_date IS NULL OR d.day <= s.cancel_date)),
u AS (SELECT account_id, usage_date AS day, sum(billable_units) AS b, sum(feature_events) AS f,
             bool_or(api_error_flag) AS e
      FROM (SELECT DISTINCT * FROM fact_usage_daily) GROUP BY 1, 2)
SELECT act.account_id, act.day, CAST(coalesce(u.b, 0) AS BIGINT) AS billable_units,
       CAST(coalesce(u.f, 0) AS BIGINT) AS feature_events, coalesce(u.e, false) AS api_error_flag
FROM act LEFT JOIN u USING (account_id, day)"""
