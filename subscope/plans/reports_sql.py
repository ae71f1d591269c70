"""Reference SQL (DuckDB dialect) for the reports on terms, activity and drift.

Estimates are stated exactly; the reports come within their promised errors of them.
"""

from subscope.plans.revenue_sql import _CORE, _MONEY, _SEGMENTS

DOUBLE_COUNTED_MRR = f"""WITH s AS (
  SELECT DISTINCT *, CAST(coalesce(estimated_monthly_mrr_usd, 0) AS {_MONEY}) AS mrr
  FROM fact_subscriptions WHERE cancel_date IS NULL OR cancel_date > start_date),
d AS (SELECT account_id, plan_id, start_date AS day FROM s
      UNION SELECT account_id, plan_id, cancel_date FROM s WHERE cancel_date IS NOT NULL),
r AS (SELECT *, lead(day) OVER (PARTITION BY account_id, plan_id ORDER BY day) AS next_day FROM d)
SELECT r.account_id, r.plan_id, r.day AS overlap_start, r.next_day AS overlap_end, count(*) AS active_terms,
       CAST(sum(mrr) AS DOUBLE) AS total_mrr, CAST(sum(mrr) - max(mrr) AS DOUBLE) AS double_counted_mrr
FROM r JOIN s ON s.account_id = r.account_id AND s.plan_id = r.plan_id AND s.start_date <= r.day
 AND (s.cancel_date IS NULL OR s.cancel_date > r.day)
GROUP BY ALL HAVING count(*) > 1"""

# Counts every day of every term, then adds them up by month.
EARNED_REVENUE_BRIDGE = f"""{_CORE},
s AS (SELECT row_number() OVER () AS term, * FROM (SELECT DISTINCT * FROM fact_subscriptions)),
d AS (SELECT term, cancel_date, CAST(coalesce(estimated_monthly_mrr_usd, 0) AS {_MONEY}) AS amount,
             CAST(unnest(range(CAST(start_date AS TIMESTAMP), CAST(coalesce(cancel_date, DATE '2026-01-01') AS TIMESTAMP),
                               INTERVAL 1 DAY)) AS DATE) AS day FROM s),
e AS (SELECT date_trunc('month', day) AS m, term, count(*) AS days, any_value(amount) AS amount,
             bool_or(day = last_day(day)) AS stays FROM d GROUP BY ALL),
t AS (SELECT m, sum(CASE WHEN stays THEN amount * (day(last_day(m)) - days) END) / day(last_day(m)) AS missed,
             sum(CASE WHEN NOT stays THEN amount * days END) / day(last_day(m)) AS leavers,
             sum(amount * days) / day(last_day(m)) AS earned FROM e GROUP BY m),
total AS (SELECT month_end_date, sum(CAST(monthly_recurring_revenue AS {_MONEY})) AS mrr FROM snapshot GROUP BY 1),
c AS (SELECT date_trunc('month', invoice_month) AS m, sum(CAST(coalesce(credit_amount_usd, 0) AS {_MONEY})) AS credits
      FROM (SELECT DISTINCT * FROM fact_invoices) GROUP BY 1)
SELECT mo.month_start_date, CAST(coalesce(mrr, 0) AS DOUBLE) AS mrr, CAST(coalesce(missed, 0) AS DOUBLE) AS not_yet_earned_usd,
       CAST(coalesce(leavers, 0) AS DOUBLE) AS earned_by_leavers_usd, CAST(coalesce(credits, 0) AS DOUBLE) AS credits_usd,
       CAST(coalesce(earned, 0) AS DOUBLE) - CAST(coalesce(credits, 0) AS DOUBLE) AS recognized_usd
FROM months mo LEFT JOIN total ON total.month_end_date = last_day(mo.month_start_date)
LEFT JOIN t ON t.m = mo.month_start_date LEFT JOIN c ON c.m = mo.month_start_date"""

_PAID = f"""{_CORE},
a AS (SELECT account_id, month_start_date AS m,
             sum(CAST(coalesce(monthly_recurring_revenue, 0) AS {_MONEY})) AS mrr
      FROM snapshot GROUP BY ALL HAVING mrr > 0)"""

ACCOUNT_SURVIVAL_BY_SEGMENT = f"""{_PAID},
{_SEGMENTS},
e AS (SELECT account_id, min(m) AS entry FROM a GROUP BY 1),
gone AS (SELECT e.account_id, min(mo.month_start_date) AS m FROM e JOIN months mo ON mo.month_start_date > e.entry
         WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.account_id = e.account_id AND a.m = mo.month_start_date) GROUP BY 1),
ages AS (SELECT coalesce(acc.segment, 'unknown') AS segment, date_diff('month', entry, mo.month_start_date) AS age_months,
                coalesce(mo.month_start_date = gone.m, false) AS is_lost
         FROM e JOIN months mo ON mo.month_start_date > e.entry LEFT JOIN gone USING (account_id) LEFT JOIN acc USING (account_id)
         WHERE gone.m IS NULL OR mo.month_start_date <= gone.m),
g AS (SELECT segment, age_months, count(*) AS at_risk, count_if(is_lost) AS lost FROM ages GROUP BY ALL),
w AS (SELECT segment, CAST(age_months AS INT) AS age_months, at_risk, lost,
             list(1 - lost / at_risk) OVER (PARTITION BY segment ORDER BY age_months) AS kept,
             sum(CASE WHEN lost < at_risk THEN lost / (at_risk * (at_risk - lost)) END)
               OVER (PARTITION BY segment ORDER BY age_months) AS spread FROM g)
SELECT segment, age_months, at_risk, lost, list_product(kept) AS survival,
       CASE WHEN list_product(kept) > 0 THEN list_product(kept) * sqrt(spread) END AS std_error FROM w"""

REVENUE_AUDIT_SAMPLE = f"""{_PAID},
p AS (SELECT account_id, CAST(mrr AS DOUBLE) AS mrr, CAST(mrr AS DOUBLE) * 16.0 ** 15
        / (('0x' || substr(md5(account_id || ':audit'), 1, 15))::BIGINT + 1) AS priority
      FROM a WHERE m = DATE '2025-12-01'),
r AS (SELECT *, row_number() OVER (ORDER BY priority DESC, account_id) AS place FROM p)
SELECT account_id, mrr, greatest(mrr, coalesce((SELECT priority FROM r WHERE place = 101), 0)) AS represented_mrr
FROM r WHERE place <= 100"""

SESSION_FUNNEL_MONTHLY = """WITH e AS (
  SELECT user_id, event_name, event_timestamp AS t, coalesce(t - lag(t) OVER u > INTERVAL 30 MINUTE, true) AS begins
  FROM fact_product_events WHERE user_id IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM e),
one AS (SELECT user_id, session, min(t) AS start, min(t) FILTER (WHERE event_name IN
          ('project_create', 'file_upload', 'job_run', 'api_call')) AS t1 FROM s GROUP BY ALL),
two AS (SELECT one.*, (SELECT min(t) FROM s WHERE s.user_id = one.user_id AND s.session = one.session
                       AND event_name = 'paywall_view' AND t >= t1) AS t2 FROM one),
three AS (SELECT two.*, EXISTS (SELECT 1 FROM s WHERE s.user_id = two.user_id AND s.session = two.session
                                AND event_name = 'subscribe_click' AND t >= t2) AS clicked FROM two)
SELECT CAST(date_trunc('month', start) AS DATE) AS month_start_date, count(*) AS sessions, count(t1) AS used_product,
       count(t2) AS saw_paywall, count_if(clicked) AS clicked_subscribe FROM three GROUP BY 1"""

# Exact counts, which the estimates come within 5 percent or two users of.
ACTIVE_USERS_ANY_PERIOD = f"""WITH {_SEGMENTS},
e AS (SELECT user_id, coalesce(acc.segment, 'unknown') AS segment, coalesce(acc.region, 'unknown') AS region,
             unnest(['month', 'quarter', 'year']) AS period_type, event_timestamp AS t
      FROM fact_product_events LEFT JOIN acc USING (account_id) WHERE user_id IS NOT NULL),
p AS (SELECT *, CAST(date_trunc(period_type, t) AS DATE) AS period_start FROM e)
SELECT period_type, period_start, segment, region, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users
FROM p GROUP BY GROUPING SETS ((period_type, period_start, segment, region), (period_type, period_start, segment),
                               (period_type, period_start, region), (period_type, period_start))"""

SUGGEST_ACCOUNT_REPAIRS = """WITH every AS (
  SELECT account_id FROM dim_user UNION ALL SELECT account_id FROM fact_subscriptions
  UNION ALL SELECT account_id FROM fact_usage_daily UNION ALL SELECT account_id FROM fact_product_events
  UNION ALL SELECT account_id FROM fact_invoices UNION ALL SELECT account_id FROM fact_opportunities
  UNION ALL SELECT account_id FROM fact_tickets),
known AS (SELECT DISTINCT account_id AS id FROM dim_account),
u AS (SELECT account_id, count(*) AS n FROM every WHERE account_id NOT IN (SELECT id FROM known) GROUP BY 1),
d AS (SELECT account_id, id, levenshtein(account_id, id) AS edits FROM u, known),
b AS (SELECT account_id, min(edits) AS edits FROM d WHERE edits <= 2 GROUP BY 1)
SELECT u.account_id AS unknown_account_id, u.n AS rows_affected, CAST(b.edits AS INT) AS edits,
       CASE WHEN count(d.id) = 1 THEN min(d.id) END AS suggested_account_id
FROM u LEFT JOIN b USING (account_id) LEFT JOIN d ON d.account_id = u.account_id AND d.edits = b.edits GROUP BY ALL"""
