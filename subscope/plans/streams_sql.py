"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from subscope.plans.builds_sql import EVENTS_LOAD
from subscope.plans.product_sql import _WINDOWED

EVENTS_STREAM_LOAD = EVENTS_LOAD

STREAMING_EVENT_COUNTS_HOURLY = """WITH r AS (
  SELECT DISTINCT * FROM fact_product_events
  WHERE ingested_at <= event_timestamp + INTERVAL 7 DAY)
SELECT CAST(date_trunc('hour', event_timestamp) AS TIMESTAMP) AS event_hour,
       CASE WHEN lower(trim(event_name)) IN ('signup', 'project_create', 'invite_sent', 'file_upload',
                                             'job_run', 'api_call', 'paywall_view', 'subscribe_click')
            THEN lower(trim(event_name)) ELSE 'other' END AS event_name,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM r GROUP BY 1, 2"""

STREAMING_PQL_ALERTS = f"""WITH {_WINDOWED},
c AS (SELECT account_id, min(event_timestamp) AS cts FROM w
      WHERE event_name = 'subscribe_click' GROUP BY 1),
n AS (SELECT account_id, event_timestamp AS nts FROM (
        SELECT account_id, event_timestamp,
               row_number() OVER (PARTITION BY account_id ORDER BY event_timestamp) AS rn
        FROM w WHERE event_name IN ('job_run', 'api_call')) WHERE rn = 3),
q AS (SELECT coalesce(c.account_id, n.account_id) AS account_id, least(c.cts, n.nts) AS qualified_at
      FROM c FULL OUTER JOIN n ON c.account_id = n.account_id)
SELECT account_id, CAST(date_trunc('month', qualified_at) AS TIMESTAMP) AS pql_month, qualified_at
FROM q"""
