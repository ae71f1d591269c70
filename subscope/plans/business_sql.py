"""Reference SQL (DuckDB dialect) for the billing, usage, sales and support jobs."""

from subscope.plans.revenue_sql import _CORE

INVOICE_CREDIT_RATE_MONTHLY = """WITH g AS (
  SELECT CAST(date_trunc('month', invoice_month) AS DATE) AS m, count(*) AS n,
         sum(CAST(invoice_amount_usd AS DECIMAL(20,6))) AS inv,
         sum(CAST(coalesce(credit_amount_usd, 0) AS DECIMAL(20,6))) AS cred
  FROM (SELECT DISTINCT * FROM fact_invoices) GROUP BY 1)
SELECT m AS month_start_date, CAST(n AS BIGINT) AS invoices, CAST(inv AS DOUBLE) AS invoiced_usd,
       CAST(cred AS DOUBLE) AS credited_usd,
       CASE WHEN inv = 0 THEN NULL ELSE CAST(cred AS DOUBLE) / CAST(inv AS DOUBLE) END AS credit_rate
FROM g"""

INVOICE_VS_MRR_VARIANCE = f"""{_CORE},
inv AS (SELECT account_id, CAST(date_trunc('month', invoice_month) AS DATE) AS m,
               sum(CAST(invoice_amount_usd AS DECIMAL(20,6))) AS inv,
               sum(CAST(coalesce(credit_amount_usd, 0) AS DECIMAL(20,6))) AS cred
        FROM (SELECT DISTINCT * FROM fact_invoices) GROUP BY 1, 2),
mrr AS (SELECT account_id, month_start_date AS m,
               sum(CAST(coalesce(monthly_recurring_revenue, 0) AS DECIMAL(20,6))) AS mrr
        FROM snapshot GROUP BY 1, 2)
SELECT inv.account_id, inv.m AS month_start_date, CAST(inv AS DOUBLE) AS invoiced_usd,
       CAST(cred AS DOUBLE) AS credited_usd, CAST(coalesce(mrr, 0) AS DOUBLE) AS mrr,
       CAST(inv - coalesce(mrr, 0) AS DOUBLE) AS variance_usd
FROM inv LEFT JOIN mrr USING (account_id, m)"""

INVOICE_VARIANCE_BY_PLAN = f"""{_CORE},
inv AS (SELECT plan_id, CAST(date_trunc('month', invoice_month) AS DATE) AS m, count(*) AS n,
               sum(CAST(invoice_amount_usd AS DECIMAL(20,6))) AS inv,
               sum(CAST(coalesce(credit_amount_usd, 0) AS DECIMAL(20,6))) AS cred
        FROM (SELECT DISTINCT * FROM fact_invoices) GROUP BY 1, 2),
mrr AS (SELECT plan_id, month_start_date AS m,
               sum(CAST(coalesce(monthly_recurring_revenue, 0) AS DECIMAL(20,6))) AS mrr
        FROM snapshot GROUP BY 1, 2),
j AS (SELECT coalesce(inv.plan_id, mrr.plan_id) AS plan_id, coalesce(inv.m, mrr.m) AS m,
             coalesce(n, 0) AS n, coalesce(inv, 0) AS inv, coalesce(cred, 0) AS cred,
             coalesce(mrr, 0) AS mrr
      FROM inv FULL OUTER JOIN mrr ON inv.plan_id = mrr.plan_id AND inv.m = mrr.m)
SELECT plan_id, m AS month_start_date, CAST(n AS BIGINT) AS invoices, CAST(inv AS DOUBLE) AS invoiced_usd,
       CAST(cred AS DOUBLE) AS credited_usd, CAST(mrr AS DOUBLE) AS mrr,
       CAST(inv - mrr AS DOUBLE) AS variance_usd,
       CASE WHEN mrr = 0 THEN NULL ELSE CAST(inv - mrr AS DOUBLE) / CAST(mrr AS DOUBLE) END AS variance_share
FROM j"""

USAGE_VS_COMMIT_MONTHLY = """WITH up AS (SELECT plan_id FROM dim_plan WHERE pricing_model = 'usage'),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
                  AS DATE) AS m),
s AS (SELECT DISTINCT * FROM fact_subscriptions WHERE plan_id IN (SELECT plan_id FROM up)),
c AS (SELECT s.account_id, months.m, sum(s.monthly_commit_units) AS committed
      FROM s JOIN months ON s.start_date <= last_day(months.m)
                        AND (s.cancel_date IS NULL OR s.cancel_date > last_day(months.m))
      GROUP BY 1, 2),
b AS (SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS m, sum(billable_units) AS billed
      FROM (SELECT DISTINCT * FROM fact_usage_daily) WHERE plan_id IN (SELECT plan_id FROM up)
      GROUP BY 1, 2)
SELECT c.account_id, c.m AS month_start_date, CAST(c.committed AS BIGINT) AS committed_units,
       CAST(coalesce(b.billed, 0) AS BIGINT) AS billed_units,
       CAST(coalesce(b.billed, 0) AS DOUBLE) / CAST(c.committed AS DOUBLE) AS utilization
FROM c LEFT JOIN b USING (account_id, m) WHERE c.committed > 0"""

SEAT_UTILIZATION_MONTHLY = """WITH sp AS (SELECT plan_id FROM dim_plan WHERE pricing_model = 'seat'),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
                  AS DATE) AS m),
s AS (SELECT DISTINCT * FROM fact_subscriptions WHERE plan_id IN (SELECT plan_id FROM sp)),
c AS (SELECT s.account_id, months.m, sum(s.seats_committed) AS seats
      FROM s JOIN months ON s.start_date <= last_day(months.m)
                        AND (s.cancel_date IS NULL OR s.cancel_date > last_day(months.m))
      GROUP BY 1, 2 HAVING sum(s.seats_committed) > 0),
u AS (SELECT account_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS m,
             count(DISTINCT user_id) AS users
      FROM fact_product_events WHERE account_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT c.account_id, c.m AS month_start_date, CAST(c.seats AS BIGINT) AS committed_seats,
       CAST(coalesce(u.users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(u.users, 0) AS DOUBLE) / CAST(c.seats AS DOUBLE) AS seat_utilization
FROM c LEFT JOIN u ON u.account_id = c.account_id AND u.m = c.m"""

API_ERROR_RATE_MONTHLY = """WITH g AS (
  SELECT lower(trim(plan_id)) AS plan_id, CAST(date_trunc('month', usage_date) AS DATE) AS m,
         count(*) AS n, count(*) FILTER (WHERE api_error_flag) AS e, sum(billable_units) AS b
  FROM (SELECT DISTINCT * FROM fact_usage_daily) GROUP BY 1, 2)
SELECT plan_id, m AS month_start_date, CAST(n AS BIGINT) AS usage_rows, CAST(e AS BIGINT) AS error_rows,
       CAST(e AS DOUBLE) / CAST(n AS DOUBLE) AS error_rate, CAST(b AS BIGINT) AS billable_units
FROM g"""

ACCOUNT_HEALTH_MONTHLY = f"""{_CORE},
am AS (SELECT account_id, month_end_date, month_start_date AS m,
              sum(CAST(coalesce(monthly_recurring_revenue, 0) AS DECIMAL(20,6))) AS mrr
       FROM snapshot GROUP BY 1, 2, 3),
u AS (SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS m,
             count(DISTINCT usage_date) AS ud, sum(feature_events) AS fe,
             count(DISTINCT usage_date) FILTER (WHERE api_error_flag) AS ed
      FROM (SELECT DISTINCT * FROM fact_usage_daily) GROUP BY 1, 2),
t AS (SELECT DISTINCT * FROM fact_tickets),
o AS (SELECT account_id, CAST(date_trunc('month', opened_date) AS DATE) AS m, count(*) AS n
      FROM t GROUP BY 1, 2),
c AS (SELECT account_id, CAST(date_trunc('month', resolved_date) AS DATE) AS m,
             avg(csat_score_1_5) FILTER (WHERE csat_score_1_5 BETWEEN 1 AND 5) AS cs
      FROM t WHERE resolved_date IS NOT NULL GROUP BY 1, 2)
SELECT am.account_id, am.month_end_date, CAST(am.mrr AS DOUBLE) AS mrr,
       CAST(coalesce(u.ud, 0) AS BIGINT) AS usage_days, CAST(coalesce(u.fe, 0) AS BIGINT) AS feature_events,
       CAST(coalesce(u.ed, 0) AS BIGINT) AS error_days, CAST(coalesce(o.n, 0) AS BIGINT) AS tickets_opened,
       CAST(c.cs AS DOUBLE) AS avg_csat
FROM am LEFT JOIN u USING (account_id, m) LEFT JOIN o USING (account_id, m)
LEFT JOIN c USING (account_id, m)"""

_LATEST = """kept AS (
  SELECT coalesce(lower(trim(source)), 'unknown') AS source,
         coalesce(lower(trim(stage)), 'unknown') AS stage, amount_usd, created_date, closed_date
  FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id
          ORDER BY (closed_date IS NOT NULL) DESC, closed_date DESC NULLS LAST, stage DESC NULLS LAST,
                   amount_usd DESC NULLS LAST, source DESC NULLS LAST, created_date DESC NULLS LAST,
                   account_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM fact_opportunities)) WHERE rn = 1)"""

OPPORTUNITIES_BY_SOURCE_STAGE = f"""WITH {_LATEST}
SELECT source, stage, CAST(count(*) AS BIGINT) AS opportunities,
       CAST(sum(CAST(amount_usd AS DECIMAL(20,6))) AS DOUBLE) AS amount_usd
FROM kept GROUP BY 1, 2"""

WIN_RATE_BY_SOURCE = f"""WITH {_LATEST},
g AS (SELECT source, count(*) FILTER (WHERE stage = 'won') AS w, count(*) FILTER (WHERE stage = 'lost') AS l,
             sum(CAST(amount_usd AS DECIMAL(20,6))) FILTER (WHERE stage = 'won') AS wa
      FROM kept GROUP BY 1)
SELECT source, CAST(w AS BIGINT) AS won, CAST(l AS BIGINT) AS lost,
       CASE WHEN w + l = 0 THEN NULL ELSE CAST(w AS DOUBLE) / CAST(w + l AS DOUBLE) END AS win_rate,
       CAST(coalesce(wa, 0) AS DOUBLE) AS won_amount_usd
FROM g"""

PIPELINE_BY_CREATED_MONTH = f"""WITH {_LATEST},
g AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, source, count(*) AS n,
             count(*) FILTER (WHERE stage NOT IN ('won', 'lost')) AS o,
             count(*) FILTER (WHERE stage = 'won') AS w, count(*) FILTER (WHERE stage = 'lost') AS l,
             sum(CAST(amount_usd AS DECIMAL(20,6))) AS p,
             sum(CAST(amount_usd AS DECIMAL(20,6))) FILTER (WHERE stage = 'won') AS wa,
             avg(closed_date - created_date) FILTER (WHERE stage = 'won' AND closed_date >= created_date) AS d
      FROM kept GROUP BY 1, 2)
SELECT created_month, source, CAST(n AS BIGINT) AS opportunities, CAST(o AS BIGINT) AS open,
       CAST(w AS BIGINT) AS won, CAST(l AS BIGINT) AS lost, CAST(coalesce(p, 0) AS DOUBLE) AS pipeline_usd,
       CAST(coalesce(wa, 0) AS DOUBLE) AS won_usd, CAST(d AS DOUBLE) AS avg_days_to_win
FROM g"""

TICKET_RESOLUTION_BY_CATEGORY = """WITH t AS (SELECT DISTINCT * FROM fact_tickets),
g AS (SELECT coalesce(lower(trim(category)), 'unknown') AS category, count(*) AS n,
             count(*) FILTER (WHERE resolved_date >= opened_date) AS r,
             avg(resolved_date - opened_date) FILTER (WHERE resolved_date >= opened_date) AS d,
             count(*) FILTER (WHERE csat_score_1_5 BETWEEN 1 AND 5) AS s,
             avg(csat_score_1_5) FILTER (WHERE csat_score_1_5 BETWEEN 1 AND 5) AS a,
             count(*) FILTER (WHERE csat_score_1_5 BETWEEN 1 AND 2) AS lo
      FROM t GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS tickets, CAST(r AS BIGINT) AS resolved,
       CAST(d AS DOUBLE) AS avg_days_to_resolve, CAST(s AS BIGINT) AS scored, CAST(a AS DOUBLE) AS avg_csat,
       CASE WHEN s = 0 THEN NULL ELSE CAST(lo AS DOUBLE) / CAST(s AS DOUBLE) END AS low_csat_share
FROM g"""

TICKET_BACKLOG_DAILY = """WITH t AS (
  SELECT coalesce(lower(trim(category)), 'unknown') AS category, opened_date,
         CASE WHEN resolved_date >= opened_date THEN resolved_date END AS r
  FROM (SELECT DISTINCT * FROM fact_tickets)),
f AS (SELECT category, min(opened_date) AS f FROM t WHERE opened_date <= DATE '2025-12-31' GROUP BY 1),
days AS (SELECT category, CAST(unnest(generate_series(f, DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM f)
SELECT days.category, days.day,
       count(t.opened_date) FILTER (WHERE t.opened_date = days.day) AS opened,
       count(t.opened_date) FILTER (WHERE t.r = days.day) AS resolved,
       count(t.opened_date) FILTER (WHERE t.r IS NULL OR t.r > days.day) AS open_tickets
FROM days LEFT JOIN t ON t.category = days.category AND t.opened_date <= days.day
GROUP BY 1, 2"""

REVENUE_TIE_OUT_MONTHLY = f"""{_CORE},
i AS (SELECT account_id, plan_id, CAST(date_trunc('month', invoice_month) AS DATE) AS m,
             sum(CAST(coalesce(invoice_amount_usd, 0) AS DECIMAL(20,6))) AS billed,
             sum(CAST(coalesce(credit_amount_usd, 0) AS DECIMAL(20,6))) AS credit
      FROM (SELECT DISTINCT * FROM fact_invoices) WHERE invoice_month < DATE '2026-01-01' GROUP BY ALL),
r AS (SELECT account_id, plan_id, month_start_date AS m,
             sum(CAST(coalesce(monthly_recurring_revenue, 0) AS DECIMAL(20,6))) AS mrr
      FROM snapshot GROUP BY ALL)
SELECT m AS month_start_date, CAST(coalesce(sum(mrr), 0) AS DOUBLE) AS mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE billed IS NULL), 0) AS DOUBLE) AS unbilled_mrr,
       CAST(coalesce(sum(billed) FILTER (WHERE mrr IS NULL), 0) AS DOUBLE) AS billed_without_mrr_usd,
       CAST(coalesce(sum(billed - mrr), 0) AS DOUBLE) AS amount_difference_usd,
       CAST(coalesce(sum(credit), 0) AS DOUBLE) AS credits_usd,
       CAST(coalesce(sum(billed), 0) - coalesce(sum(credit), 0) AS DOUBLE) AS net_billed_usd
FROM i FULL JOIN r USING (account_id, plan_id, m) GROUP BY 1"""

CAC_PAYBACK_BY_CHANNEL = f"""{_CORE},
a AS (SELECT account_id, month_end_date AS e,
             sum(CAST(coalesce(monthly_recurring_revenue, 0) AS DECIMAL(20,6))) AS mrr
      FROM snapshot GROUP BY ALL HAVING mrr > 0),
first_paid AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY e) = 1),
lead AS (SELECT account_id, created_date, lower(trim(source)) AS source FROM fact_opportunities
         WHERE trim(source) <> ''
         QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_date, lower(trim(source))) = 1),
won AS (SELECT CAST(date_trunc('month', e) AS DATE) AS m,
               if(created_date <= e, source, 'self_serve') AS channel, count(*) AS n, sum(mrr) AS mrr
        FROM first_paid LEFT JOIN lead USING (account_id) GROUP BY 1, 2),
spent AS (SELECT CAST(date_trunc('month', spend_month) AS DATE) AS m,
                 coalesce(nullif(lower(trim(channel)), ''), 'unknown') AS channel,
                 sum(CAST(coalesce(spend_usd, 0) AS DECIMAL(20,6))) AS usd
          FROM (SELECT DISTINCT * FROM fact_marketing_spend) GROUP BY 1, 2)
SELECT m AS month_start_date, channel, CAST(coalesce(usd, 0) AS DOUBLE) AS spend_usd,
       coalesce(n, 0) AS new_accounts, CAST(coalesce(mrr, 0) AS DOUBLE) AS new_mrr,
       CAST(coalesce(usd, 0) AS DOUBLE) / n AS cac_usd,
       CAST(coalesce(usd, 0) AS DOUBLE) / CAST(mrr AS DOUBLE) AS payback_months
FROM won FULL JOIN spent USING (m, channel)"""
