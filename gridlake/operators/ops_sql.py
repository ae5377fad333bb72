"""DuckDB statements stating what the operations reports return (used by the tests).

Defaults match the query functions: report times are the newest timestamp of the
table read, the warehouse is the one with the most usage records, the pipeline the
one with the most updates, the listed report the (owner, report) with most tiles.
"""

_QUESTIONS_7D = (
    "SELECT * FROM ai_questions WHERE created_at >= "
    "(SELECT max(created_at) FROM ai_questions) - INTERVAL 7 DAYS"
)

# Nearest-rank 95th percentile: the value at position ceil(0.95 n) of the sorted non-null values.
AI_USAGE_SQL = f"""WITH q AS ({_QUESTIONS_7D}),
lat AS (
  SELECT latency_ms, row_number() OVER (ORDER BY latency_ms) AS rn, COUNT(*) OVER () AS n
  FROM q WHERE latency_ms IS NOT NULL
)
SELECT CAST(COUNT(*) AS BIGINT) AS questions_7d,
  CAST(COUNT(feedback) AS BIGINT) AS rated_answers,
  CASE WHEN COUNT(feedback) > 0 THEN
    CAST(round(CAST(100 * COUNT(*) FILTER (WHERE feedback = 'up') AS DECIMAL(38,10)) / COUNT(feedback), 1) AS DOUBLE)
  END AS helpful_pct,
  (SELECT CAST(round(CAST(latency_ms AS DECIMAL(20,0)) / 1000, 2) AS DOUBLE) FROM lat WHERE rn = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_s
FROM q"""

AI_GATEWAY_USAGE_SQL = """SELECT destination_model, api_type, CAST(COUNT(*) AS BIGINT) AS requests_7d,
  CAST(SUM(input_tokens) AS BIGINT) AS input_tokens_7d,
  CAST(SUM(output_tokens) AS BIGINT) AS output_tokens_7d,
  CAST(SUM(total_tokens) AS BIGINT) AS total_tokens_7d,
  CAST(round(CAST(SUM(latency_ms) AS DECIMAL(38,10)) / COUNT(latency_ms), 0) AS DOUBLE) AS avg_latency_ms
FROM model_usage
WHERE event_time >= (SELECT max(event_time) FROM model_usage) - INTERVAL 7 DAYS
GROUP BY destination_model, api_type"""

_PRICE_MATCH = """FROM billing_usage u JOIN list_prices p ON u.sku_name = p.sku_name
  AND u.usage_start_time >= p.price_start_time
  AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)"""

_TOP_WAREHOUSE = """(SELECT usage_metadata.warehouse_id FROM billing_usage
  WHERE usage_metadata.warehouse_id IS NOT NULL
  GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)"""

WAREHOUSE_SPEND_SQL = f"""SELECT CAST(SUM(u.usage_quantity * p.pricing."default") AS DECIMAL(38,2)) AS usd_mtd
{_PRICE_MATCH}
WHERE u.usage_metadata.warehouse_id = {_TOP_WAREHOUSE}
  AND u.usage_date >= date_trunc('month', (SELECT max(usage_start_time) FROM billing_usage))"""

PRICED_USAGE_SQL = f"""SELECT u.record_id, u.sku_name, u.usage_date, u.usage_metadata.warehouse_id AS warehouse_id,
  u.usage_quantity, p.price_start_time, p.pricing."default" AS unit_price,
  CAST(u.usage_quantity * p.pricing."default" AS DECIMAL(37,12)) AS cost_usd
{_PRICE_MATCH}"""

REPORT_ITEM_COUNTS_SQL = """SELECT owner_email, report_id, CAST(COUNT(*) AS BIGINT) AS item_count
FROM report_items GROUP BY owner_email, report_id"""

NEXT_ITEM_POSITION_SQL = """SELECT report_id, CAST(MAX(position) + 1 AS INTEGER) AS next_position
FROM report_items GROUP BY report_id"""

OWNER_REPORT_ITEMS_SQL = """WITH pick AS (
  SELECT owner_email, report_id FROM report_items
  GROUP BY owner_email, report_id ORDER BY COUNT(*) DESC, owner_email, report_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY i.position, i.created_at, i.item_id) AS INTEGER) AS display_order,
  i.item_id, i.visual_id, i.filters_json, i.title, i.position
FROM report_items i JOIN pick USING (owner_email, report_id)
ORDER BY display_order"""

SAVED_FILTER_PARSE_SQL = """SELECT item_id, report_id, visual_id,
  CASE WHEN ok THEN coalesce(j ->> 'region', 'All') END AS region,
  CASE WHEN ok THEN coalesce(j ->> 'period', 'All') END AS period,
  CASE WHEN ok THEN coalesce(j ->> 'risk', 'All') END AS risk,
  ok AS valid
FROM (
  SELECT *, coalesce(json_valid(filters_json) AND json_type(filters_json) = 'OBJECT', false) AS ok,
    CASE WHEN json_valid(filters_json) THEN CAST(filters_json AS JSON) END AS j
  FROM report_items
)"""
