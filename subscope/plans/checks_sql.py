"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from subscope.plans.revenue_sql import (_CORE, _INCLUSIVE, _SUBS, ARR_BRIDGE, ARR_BRIDGE_BY_SLICE,
                                        NRR_MONTHLY, _MV_CORE)

CHECK_NON_NEGATIVE = """SELECT CAST(count(*) FILTER (WHERE estimated_monthly_mrr_usd < 0) AS BIGINT)
       AS num_negative_rows
FROM (SELECT DISTINCT * FROM fact_subscriptions)"""

_PLAN_TOTALS = """pt AS (
  SELECT c.month_end_date, c.company, p.plans FROM
    (SELECT month_end_date, sum(CAST(monthly_recurring_revenue AS DECIMAL(20,6))) AS company
     FROM snapshot GROUP BY 1) c
  JOIN (SELECT month_end_date, sum(s) AS plans FROM
          (SELECT month_end_date, plan_id, sum(CAST(monthly_recurring_revenue AS DECIMAL(20,6))) AS s
           FROM snapshot GROUP BY 1, 2) GROUP BY 1) p USING (month_end_date))"""

CHECK_PLAN_TOTALS = f"""{_CORE},
{_PLAN_TOTALS}
SELECT month_end_date, CAST(company AS DOUBLE) AS company_total_mrr,
       CAST(plans AS DOUBLE) AS plan_total_mrr,
       CAST(round(company - plans, 2) AS DOUBLE) AS difference_mrr FROM pt"""

CHECK_ACTIVE_RULE = f"""WITH {_SUBS},
{_INCLUSIVE}
SELECT CAST(count(*) AS BIGINT) AS invalid_active_rows FROM incl i
WHERE NOT EXISTS (SELECT 1 FROM subs s WHERE s.account_id = i.account_id AND s.plan_id = i.plan_id
                    AND s.start_date <= i.month_end_date
                    AND (s.cancel_date IS NULL OR s.cancel_date > i.month_end_date))"""

MRR_ASSERTIONS = f"""{_CORE},
{_PLAN_TOTALS}
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM snapshot WHERE monthly_recurring_revenue < 0)
    AS negative_mrr_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pt WHERE round(company - plans, 2) <> 0)
    AS months_with_plan_difference,
  (SELECT CAST(count(*) AS BIGINT) FROM snapshot i
   WHERE NOT EXISTS (SELECT 1 FROM subs s WHERE s.account_id = i.account_id
                       AND s.plan_id = i.plan_id AND s.start_date <= i.month_end_date
                       AND (s.cancel_date IS NULL OR s.cancel_date > i.month_end_date)))
    AS invalid_active_rows"""

CHECK_MOVEMENT_IDENTITY = f"""{_MV_CORE}
SELECT month_end_date,
       CAST(round(sum(current_month_mrr) - (sum(previous_month_mrr) + sum(new_mrr)
             + sum(expansion_mrr) - sum(contraction_mrr) - sum(churned_mrr)), 2) AS DOUBLE)
         AS residual
FROM mv GROUP BY month_end_date"""

_REFS = [
    ("dim_user", "account_id", "dim_account", "account_id"),
    ("fact_subscriptions", "account_id", "dim_account", "account_id"),
    ("fact_usage_daily", "account_id", "dim_account", "account_id"),
    ("fact_product_events", "account_id", "dim_account", "account_id"),
    ("fact_invoices", "account_id", "dim_account", "account_id"),
    ("fact_opportunities", "account_id", "dim_account", "account_id"),
    ("fact_tickets", "account_id", "dim_account", "account_id"),
    ("fact_subscriptions", "plan_id", "dim_plan", "plan_id"),
    ("fact_usage_daily", "plan_id", "dim_plan", "plan_id"),
    ("fact_invoices", "plan_id", "dim_plan", "plan_id"),
    ("fact_product_events", "user_id", "dim_user", "user_id"),
]

CHECK_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, CAST(count(*) AS BIGINT) AS orphan_rows "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for ct, cc, pt, pc in _REFS)

_PRICE = """CASE WHEN CAST(p.list_price_month AS DECIMAL(20,6)) = 0 AND p.unit_rate_usd IS NULL THEN 0
            WHEN p.pricing_model = 'seat'
              THEN CAST(s.seats_committed AS DECIMAL(20,0)) * CAST(p.list_price_month AS DECIMAL(20,6))
            WHEN p.pricing_model = 'usage'
              THEN CAST(s.monthly_commit_units AS DECIMAL(20,0)) * CAST(p.unit_rate_usd AS DECIMAL(20,6))
       END"""

CHECK_PRICING = f"""WITH r AS (
  SELECT s.plan_id, round({_PRICE}, 2) AS e,
         round(CAST(s.estimated_monthly_mrr_usd AS DECIMAL(20,6)), 2) AS g
  FROM (SELECT DISTINCT * FROM fact_subscriptions) s JOIN dim_plan p USING (plan_id)),
c AS (SELECT plan_id, count(*) AS n,
             count(*) FILTER (WHERE e IS NULL OR g IS NULL OR e <> g) AS bad FROM r GROUP BY 1)
SELECT p.plan_id, CAST(coalesce(c.n, 0) AS BIGINT) AS checked_rows,
       CAST(coalesce(c.bad, 0) AS BIGINT) AS mismatched_rows
FROM dim_plan p LEFT JOIN c USING (plan_id)"""

_KEYS = [("dim_account", "account_id"), ("dim_user", "user_id"),
         ("fact_opportunities", "opportunity_id"), ("fact_tickets", "ticket_id"),
         ("dim_plan", "plan_id")]

CHECK_UNIQUE_GRAIN = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(a.k AS VARCHAR) AS key_value, CAST(a.n AS BIGINT) AS row_count, "
    f"CAST(d.n AS BIGINT) AS distinct_rows FROM "
    f"(SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY 1 HAVING count(*) > 1) a JOIN "
    f"(SELECT {k} AS k, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d "
    f"ON a.k IS NOT DISTINCT FROM d.k"
    for t, k in _KEYS)

CHECK_NRR_BOUNDS = f"""SELECT month_end_date, current_month_nrr FROM ({NRR_MONTHLY}) x
WHERE current_month_nrr < 0 OR current_month_nrr > 200"""

_MEASURES = ["starting_arr", "ending_arr", "est_new_arr", "est_exp_arr", "est_contr_arr",
             "est_churned_arr"]


def _long(src: str, value: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT month_end_date, '{m}' AS measure, CAST({m} AS DECIMAL(20,6)) AS {value} FROM ({src}) x{i}"
        for i, m in enumerate(_MEASURES))


CHECK_SLICE_TOTALS = f"""WITH t AS ({_long(ARR_BRIDGE, 'company_total')}),
s AS (SELECT month_end_date, measure, sum(v) AS slice_sum
      FROM ({_long(ARR_BRIDGE_BY_SLICE, 'v')}) y GROUP BY 1, 2)
SELECT t.month_end_date, t.measure, CAST(coalesce(s.slice_sum, 0) AS DOUBLE) AS slice_sum,
       CAST(t.company_total AS DOUBLE) AS company_total,
       CAST(round(coalesce(s.slice_sum, 0) - t.company_total, 2) AS DOUBLE) AS difference
FROM t LEFT JOIN s USING (month_end_date, measure)"""


def _rule(table: str, column: str, rule: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}")


def _allowed(column: str, values: list[str]) -> str:
    inside = ", ".join(f"'{v}'" for v in values)
    return f"{column} IS NOT NULL AND {column} NOT IN ({inside})"


CHECK_COLUMNS = "\nUNION ALL\n".join([
    _rule("dim_account", "segment", "allowed", _allowed("segment", ["small", "mid", "enterprise"])),
    _rule("dim_account", "segment", "required", "segment IS NULL"),
    _rule("dim_account", "region", "allowed", _allowed("region", ["us", "eu", "apac"])),
    _rule("dim_account", "region", "required", "region IS NULL"),
    _rule("dim_user", "role", "allowed", _allowed("role", ["admin", "member"])),
    _rule("dim_user", "role", "required", "role IS NULL"),
    _rule("dim_plan", "pricing_model", "allowed", _allowed("pricing_model", ["seat", "usage"])),
    _rule("fact_subscriptions", "estimated_monthly_mrr_usd", "required",
          "estimated_monthly_mrr_usd IS NULL"),
    _rule("fact_subscriptions", "estimated_monthly_mrr_usd", "range",
          "estimated_monthly_mrr_usd < 0"),
    _rule("fact_product_events", "event_name", "allowed", _allowed("event_name", [
        "signup", "project_create", "invite_sent", "file_upload", "job_run", "api_call",
        "paywall_view", "subscribe_click"])),
    _rule("fact_product_events", "user_id", "required", "user_id IS NULL"),
    _rule("fact_product_events", "account_id", "required", "account_id IS NULL"),
    _rule("fact_opportunities", "stage", "allowed", _allowed("stage", [
        "discovery", "evaluation", "procurement", "won", "lost"])),
    _rule("fact_opportunities", "source", "allowed", _allowed("source", [
        "inbound", "outbound", "partner"])),
    _rule("fact_tickets", "category", "allowed", _allowed("category", [
        "billing", "onboarding", "bug", "how_to", "feature_request"])),
    _rule("fact_tickets", "csat_score_1_5", "range", "csat_score_1_5 < 1 OR csat_score_1_5 > 5"),
])

CHECK_CONTIGUOUS_MONTHS = """WITH m AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', invoice_month) AS DATE) AS m FROM fact_invoices),
span AS (SELECT account_id, min(m) AS lo, max(m) AS hi FROM m GROUP BY 1),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT g.account_id, g.m AS month_start_date FROM g
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.account_id = g.account_id AND m.m = g.m)"""
