"""The state of saved reports after all requests, as one DuckDB statement for the tests."""

SAVED_REPORT_CHANGES_SQL = """
WITH placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY created_at, item_id) - 1 AS INTEGER) AS place
    FROM report_items
)
SELECT owner_email, report_id, min(created_at) AS created_at,
       count(*) FILTER (title <> visual_id) AS item_count,
       max(place) FILTER (title <> visual_id) AS last_position
FROM placed
GROUP BY owner_email, report_id
"""
