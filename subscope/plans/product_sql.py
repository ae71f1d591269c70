"""Reference SQL (DuckDB dialect) for the product jobs, used to test them.

Windows are written as correlated EXISTS subqueries and plain joins over raw
events, independent of the pre-aggregated plans of the jobs.
"""

from subscope.plans.revenue_sql import _round_ratio

_SIGNUP = """acc AS (SELECT account_id, min(first_seen_date) AS fs FROM dim_account GROUP BY 1),
sg0 AS (SELECT account_id, min(event_timestamp) AS ts FROM fact_product_events
        WHERE event_name = 'signup' AND account_id IS NOT NULL GROUP BY 1),
sg AS (SELECT acc.account_id, coalesce(CAST(sg0.ts AS DATE), acc.fs) AS signup_date
       FROM acc LEFT JOIN sg0 USING (account_id))"""

_FLAGS = f"""{_SIGNUP},
flags AS (
  SELECT sg.account_id, sg.signup_date,
         EXISTS (SELECT 1 FROM fact_product_events e
                 WHERE e.account_id = sg.account_id
                   AND e.event_name IN ('project_create', 'file_upload', 'api_call', 'job_run')
                   AND CAST(e.event_timestamp AS DATE) >= sg.signup_date
                   AND CAST(e.event_timestamp AS DATE) < sg.signup_date + 7) AS activated_7d_flag
  FROM sg)"""

ACCOUNT_SIGNUP = f"""WITH {_SIGNUP}
SELECT account_id, signup_date FROM sg"""

ACCOUNT_ACTIVATION_FLAGS = f"""WITH {_FLAGS}
SELECT account_id, signup_date, activated_7d_flag FROM flags"""

ACTIVATION_7D_ACCOUNT = f"""WITH {_FLAGS},
g AS (SELECT CAST(date_trunc('month', signup_date) AS TIMESTAMP) AS signup_month,
             count(*) AS n, count(*) FILTER (WHERE activated_7d_flag) AS a
      FROM flags GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS signups, CAST(a AS BIGINT) AS activated_7d,
       {_round_ratio('a', 'n', 2)} AS activation_rate_7d FROM g"""

ACTIVATION_CURVE = f"""WITH {_SIGNUP},
k AS (
  SELECT sg.account_id, sg.signup_date,
         (SELECT min(CAST(e.event_timestamp AS DATE)) FROM fact_product_events e
          WHERE e.account_id = sg.account_id
            AND e.event_name IN ('project_create', 'file_upload', 'api_call', 'job_run')
            AND CAST(e.event_timestamp AS DATE) >= sg.signup_date
            AND CAST(e.event_timestamp AS DATE) < sg.signup_date + 28) - sg.signup_date AS k
  FROM sg),
d AS (SELECT signup_date, k, unnest(range(1, 29)) AS n FROM k)
SELECT CAST(date_trunc('month', signup_date) AS TIMESTAMP) AS signup_month, CAST(n AS INTEGER) AS day_n,
       count(*) AS signups, count(*) FILTER (WHERE k < n) AS activated,
       CAST(count(*) FILTER (WHERE k < n) AS DOUBLE) / count(*) AS activation_rate
FROM d GROUP BY 1, 2"""

ACTIVATION_7D_USER = f"""WITH s AS (
  SELECT user_id, min(event_timestamp) AS sts FROM fact_product_events
  WHERE user_id IS NOT NULL AND lower(event_name) = 'signup' GROUP BY 1),
f AS (
  SELECT s.user_id, s.sts,
         EXISTS (SELECT 1 FROM fact_product_events e
                 WHERE e.user_id = s.user_id
                   AND lower(e.event_name) IN ('project_create', 'file_upload', 'job_run')
                   AND e.event_timestamp BETWEEN s.sts AND s.sts + INTERVAL 7 DAY) AS a
  FROM s),
g AS (SELECT CAST(date_trunc('month', sts) AS TIMESTAMP) AS signup_month, count(*) AS n,
             count(*) FILTER (WHERE a) AS a FROM f GROUP BY 1)
SELECT signup_month, CAST(n AS BIGINT) AS signups, CAST(a AS BIGINT) AS activated_7d,
       {_round_ratio('a', 'n', 4)} AS activation_rate_7d FROM g"""

ACTIVATION_BY_SLICE = f"""WITH {_FLAGS},
dims AS (
  SELECT DISTINCT account_id,
         CASE WHEN trim(segment) = '' OR segment IS NULL THEN 'unknown'
              ELSE lower(trim(segment)) END AS segment,
         CASE WHEN trim(region) = '' OR region IS NULL THEN 'unknown'
              ELSE lower(trim(region)) END AS region
  FROM dim_account),
fp AS (SELECT s.account_id, max(s.plan_id) AS first_plan FROM fact_subscriptions s
       WHERE s.start_date = (SELECT min(t.start_date) FROM fact_subscriptions t
                             WHERE t.account_id = s.account_id)
       GROUP BY 1),
j AS (SELECT f.activated_7d_flag AS a, coalesce(d.segment, 'unknown') AS seg,
             coalesce(d.region, 'unknown') AS reg, coalesce(fp.first_plan, 'none') AS pl
      FROM flags f LEFT JOIN dims d USING (account_id) LEFT JOIN fp USING (account_id)),
u AS (SELECT 'segment' AS slice_type, seg AS slice_value, a FROM j
      UNION ALL SELECT 'region', reg, a FROM j
      UNION ALL SELECT 'plan', pl, a FROM j)
SELECT slice_type, slice_value, CAST(count(*) AS BIGINT) AS signups,
       CAST(count(*) FILTER (WHERE a) AS BIGINT) AS activated_7d,
       CAST(count(*) FILTER (WHERE a) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS activation_rate_7d
FROM u GROUP BY 1, 2"""

_WINDOWED = """ev AS (SELECT DISTINCT * FROM fact_product_events WHERE account_id IS NOT NULL),
s AS (SELECT account_id, min(event_timestamp) AS sts FROM ev
      WHERE lower(event_name) = 'signup' GROUP BY 1),
w AS (SELECT ev.*, s.sts FROM ev JOIN s USING (account_id)
      WHERE ev.event_timestamp BETWEEN s.sts AND s.sts + INTERVAL 28 DAY)"""

PQL_WINDOW_COUNTS = f"""WITH {_WINDOWED}
SELECT account_id, event_name, CAST(count(*) AS BIGINT) AS event_count FROM w GROUP BY 1, 2"""

PQL_ACCOUNTS = f"""WITH {_WINDOWED},
c AS (SELECT account_id, sts, count(*) FILTER (WHERE event_name = 'subscribe_click') AS cl,
             count(*) FILTER (WHERE event_name = 'job_run') AS jr,
             count(*) FILTER (WHERE event_name = 'api_call') AS ac
      FROM w GROUP BY 1, 2)
SELECT account_id, CAST(date_trunc('month', sts) AS TIMESTAMP) AS pql_month
FROM c WHERE cl >= 1 OR jr >= 3 OR ac >= 3"""

# The instant at which each account first meets the documented rule.
_QUALIFIED = f"""{_WINDOWED},
c AS (SELECT account_id, min(event_timestamp) AS cts FROM w
      WHERE event_name = 'subscribe_click' GROUP BY 1),
n AS (SELECT account_id, event_timestamp AS nts FROM (
        SELECT account_id, event_timestamp,
               row_number() OVER (PARTITION BY account_id ORDER BY event_timestamp) AS rn
        FROM w WHERE event_name IN ('job_run', 'api_call')) WHERE rn = 3),
q AS (SELECT account_id, least(cts, nts) AS met_at FROM c FULL OUTER JOIN n USING (account_id))"""

PQL_ACCOUNTS_COMBINED = f"""WITH {_QUALIFIED}
SELECT account_id, CAST(date_trunc('month', met_at) AS TIMESTAMP) AS pql_month FROM q"""


def _step(name: str) -> str:
    return (f"EXISTS (SELECT 1 FROM fact_product_events e WHERE e.user_id = s.user_id "
            f"AND e.event_name = '{name}' "
            f"AND e.event_timestamp BETWEEN s.sts AND s.sts + INTERVAL 28 DAY)")


PRODUCT_FUNNEL_MONTHLY = f"""WITH s AS (
  SELECT user_id, min(event_timestamp) AS sts FROM fact_product_events
  WHERE user_id IS NOT NULL AND event_name = 'signup' GROUP BY 1),
f AS (SELECT s.sts, {_step('project_create')} AS cp, {_step('invite_sent')} AS si,
             {_step('subscribe_click')} AS cs FROM s)
SELECT CAST(date_trunc('month', sts) AS TIMESTAMP) AS signup_month, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE cp) AS BIGINT) AS created_project,
       CAST(count(*) FILTER (WHERE si) AS BIGINT) AS sent_invite,
       CAST(count(*) FILTER (WHERE cs) AS BIGINT) AS clicked_subscribe
FROM f GROUP BY 1"""

MONTHLY_ACTIVE_USERS = """WITH r AS (
  SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS m, count(*) AS n
  FROM (SELECT DISTINCT * FROM fact_product_events) GROUP BY 1),
u AS (
  SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS m,
         count(DISTINCT user_id) AS users, count(DISTINCT account_id) AS accounts
  FROM fact_product_events GROUP BY 1)
SELECT r.m AS month_start_date, CAST(r.n AS BIGINT) AS events, CAST(u.users AS BIGINT) AS active_users,
       CAST(u.accounts AS BIGINT) AS active_accounts
FROM r JOIN u USING (m)"""

TOP_ACCOUNTS_BY_EVENTS = """WITH ev AS (SELECT DISTINCT * FROM fact_product_events WHERE account_id IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS m, account_id, count(*) AS n
      FROM ev GROUP BY 1, 2)
SELECT m AS month_start_date, CAST(rk AS INTEGER) AS rank, account_id, CAST(n AS BIGINT) AS events
FROM (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, account_id) AS rk FROM c)
WHERE rk <= 10"""

DAYS_TO_PQL_BY_COHORT = f"""WITH {_QUALIFIED},
d AS (SELECT CAST(date_trunc('month', sts) AS TIMESTAMP) AS signup_month, epoch_us(met_at) - epoch_us(sts) AS us
      FROM s LEFT JOIN q USING (account_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY signup_month ORDER BY us NULLS LAST) AS rn,
             count(us) OVER (PARTITION BY signup_month) AS n FROM d)
SELECT signup_month, count(*) AS signups, count(us) AS pql_accounts,
       min(us) FILTER (WHERE 100 * rn >= 50 * n) / 86400000000 AS median_days,
       min(us) FILTER (WHERE 100 * rn >= 90 * n) / 86400000000 AS p90_days
FROM r GROUP BY 1"""

PQL_PAID_CONVERSION = f"""WITH {_QUALIFIED},
p AS (SELECT account_id, min(start_date) AS paid FROM fact_subscriptions
      WHERE estimated_monthly_mrr_usd > 0 AND coalesce(cancel_date > start_date, true) GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', met_at) AS TIMESTAMP) AS pql_month, paid - CAST(met_at AS DATE) AS days
      FROM q LEFT JOIN p USING (account_id)),
g AS (SELECT pql_month, count(*) AS n, count(*) FILTER (WHERE days <= 0) AS had,
             count(*) FILTER (WHERE days > 0 AND days <= 90) AS got FROM d GROUP BY 1)
SELECT pql_month, n AS pql_accounts, had AS already_paying, got AS converted_90d,
       got / nullif(n - had, 0) AS conversion_rate FROM g"""

ACTIVATION_7D_FIRST_SEEN = """WITH a AS (
  SELECT DISTINCT account_id, CAST(first_seen_date AS TIMESTAMP) AS seen FROM dim_account)
SELECT CAST(date_trunc('month', seen) AS TIMESTAMP) AS signup_month, count(*) AS signups,
       count(*) FILTER (WHERE did) AS activated_7d, count(*) FILTER (WHERE did) / count(*) AS activation_rate_7d
FROM (SELECT seen, EXISTS (
        SELECT 1 FROM fact_product_events e WHERE e.account_id = a.account_id
        AND e.event_name IN ('project_create', 'invite_sent', 'file_upload')
        AND e.event_timestamp BETWEEN a.seen AND a.seen + INTERVAL 7 DAY) AS did FROM a)
GROUP BY 1"""

USER_RETENTION_BY_SIGNUP_COHORT = """WITH s AS (
  SELECT user_id, min(event_timestamp) AS signed_at, CAST(date_trunc('month', min(event_timestamp)) AS DATE) AS c
  FROM fact_product_events WHERE lower(event_name) = 'signup' AND user_id IS NOT NULL GROUP BY 1),
n AS (SELECT c, count(*) AS users FROM s GROUP BY 1),
k AS (SELECT c, CAST(date_trunc('month', event_timestamp) AS DATE) AS m, count(DISTINCT user_id) AS kept
      FROM s JOIN fact_product_events e USING (user_id) WHERE event_timestamp >= signed_at GROUP BY 1, 2),
g AS (SELECT c, users, CAST(unnest(generate_series(c, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM n)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, users AS cohort_users,
       coalesce(kept, 0) AS retained_users, coalesce(kept, 0) / users AS retention
FROM g LEFT JOIN k USING (c, m)"""
