"""Declared schemas of the subscription tables and their documented values."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, F64, B, TS = (T.StringType(), T.DateType(), T.LongType(), T.DoubleType(),
                       T.BooleanType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_plan": _schema(("plan_id", S), ("plan_name", S), ("pricing_model", S),
                        ("list_price_month", F64), ("unit_rate_usd", F64)),
    "dim_account": _schema(("account_id", S), ("segment", S), ("region", S),
                           ("first_seen_date", D)),
    "dim_user": _schema(("user_id", S), ("account_id", S), ("role", S), ("created_date", D)),
    "fact_subscriptions": _schema(("account_id", S), ("plan_id", S), ("start_date", D),
                                  ("cancel_date", D), ("seats_committed", L),
                                  ("monthly_commit_units", L),
                                  ("estimated_monthly_mrr_usd", F64)),
    "fact_usage_daily": _schema(("account_id", S), ("plan_id", S), ("usage_date", D),
                                ("billable_units", L), ("feature_events", L),
                                ("api_error_flag", B)),
    "fact_product_events": _schema(("event_timestamp", TS), ("account_id", S), ("user_id", S),
                                   ("event_name", S), ("ingested_at", TS)),
    "fact_invoices": _schema(("invoice_month", D), ("account_id", S), ("plan_id", S),
                             ("invoice_amount_usd", F64), ("credit_amount_usd", F64)),
    "fact_opportunities": _schema(("opportunity_id", S), ("account_id", S), ("source", S),
                                  ("stage", S), ("amount_usd", F64), ("created_date", D),
                                  ("closed_date", D)),
    "fact_tickets": _schema(("ticket_id", S), ("account_id", S), ("category", S),
                            ("opened_date", D), ("resolved_date", D), ("csat_score_1_5", L)),
    "fact_marketing_spend": _schema(("campaign_id", S), ("spend_month", D), ("channel", S),
                                    ("spend_usd", F64)),
}

# Documented allowed values, in the data dictionary's order.
SEGMENTS = ["enterprise", "mid", "small"]
REGIONS = ["us", "eu", "apac"]
ROLES = ["admin", "member"]
PRICING_MODELS = ["seat", "usage"]
EVENT_NAMES = ["signup", "project_create", "invite_sent", "file_upload", "job_run",
               "api_call", "paywall_view", "subscribe_click"]
OPPORTUNITY_STAGES = ["discovery", "evaluation", "procurement", "won", "lost"]
OPPORTUNITY_SOURCES = ["inbound", "outbound", "partner"]
TICKET_CATEGORIES = ["billing", "onboarding", "bug", "how_to", "feature_request"]

# Product actions that count towards seven-day activation, per rule.
ACCOUNT_ACTIVATION_ACTIONS = ["project_create", "file_upload", "api_call", "job_run"]
FIRST_SEEN_ACTIVATION_ACTIONS = ["project_create", "invite_sent", "file_upload"]
USER_ACTIVATION_ACTIONS = ["project_create", "file_upload", "job_run"]
