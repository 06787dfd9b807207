"""DuckDB SQL stating what the history and training-profile queries return, used to test them."""

LATEST_CTE = """
latest AS (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
  FROM prediction_log ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 500
)"""

FILTER_PREDICTIONS_SQL = """
SELECT * FROM prediction_log
WHERE user_id = 0 AND created_at >= TIMESTAMP '2026-02-01 00:00:00'
  AND created_at <= TIMESTAMP '2026-02-07 23:59:59.999999' AND source = 'scheduled'"""

LATEST_PREDICTIONS_SQL = f"""WITH {LATEST_CTE}
SELECT rank, id, user_id, prediction_result, probability, source, model_version, created_at FROM latest"""

PREDICTION_KPIS_SQL = f"""WITH {LATEST_CTE}
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE prediction_result = 1) AS BIGINT) AS will_reorder,
       CAST(count(*) - count(*) FILTER (WHERE prediction_result = 1) AS BIGINT) AS will_not,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE prediction_result = 1) / count(*) END
         AS reorder_share
FROM latest"""

DAILY_REORDER_RATE_SQL = f"""WITH {LATEST_CTE}
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE prediction_result = 1) AS BIGINT) AS reordered,
       count(*) FILTER (WHERE prediction_result = 1) / count(*) AS reorder_rate
FROM latest WHERE created_at IS NOT NULL GROUP BY 1"""

HISTORY_DASHBOARD_SQL = """
WITH page AS (
  SELECT * FROM prediction_log
  WHERE created_at >= TIMESTAMP '2026-03-24 23:59:59.999999' AND created_at <= TIMESTAMP '2026-03-31 23:59:59.999999'
  ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 500
), totals AS (
  SELECT CAST(count(*) AS BIGINT) AS page_total,
         CAST(count(*) FILTER (WHERE prediction_result = 1) AS BIGINT) AS page_will_reorder FROM page
)
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE prediction_result = 1) AS BIGINT) AS reordered,
       count(*) FILTER (WHERE prediction_result = 1) / count(*) AS reorder_rate,
       any_value(page_total) AS page_total, any_value(page_will_reorder) AS page_will_reorder,
       any_value(page_total - page_will_reorder) AS page_will_not,
       any_value(page_will_reorder / page_total) AS page_reorder_share
FROM page, totals WHERE created_at IS NOT NULL GROUP BY 1"""

TIME_FIELDS_SQL = """
SELECT id, CAST(created_at AS DATE) AS created_date, strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS date_text,
       CAST(created_at AS DATE) - 7 AS week_before,
       epoch_us(created_at) / 1e6 AS epoch_seconds
FROM prediction_log"""

DISPLAY_LABELS_SQL = """
SELECT id, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][input_features.order_dow + 1] AS day_name,
       CASE WHEN prediction_result = 1 THEN '✅ Will Reorder' ELSE '❌ Won''t Reorder' END AS decision_label,
       CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%' AS pct_text
FROM (SELECT *, CASE WHEN u % 10 > 5 THEN u // 10 + 1 WHEN u % 10 = 5 THEN u // 10 + (u // 10) % 2
                     ELSE u // 10 END AS t
      FROM (SELECT *, CAST(round(probability * 10000) AS BIGINT) AS u FROM prediction_log))"""

LABEL_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS positive_rate
FROM order_lines"""

STANDARD_SCALE_SQL = """
SELECT feature, CAST(position AS INTEGER) AS position, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM (
  SELECT 'order_dow' AS feature, 0 AS position, avg(order_dow) AS mean, stddev_pop(order_dow) AS sd FROM r
  UNION ALL SELECT 'order_hour_of_day', 1, avg(order_hour_of_day), stddev_pop(order_hour_of_day) FROM r
  UNION ALL SELECT 'days_since_prior', 2, avg(days_since_prior), stddev_pop(days_since_prior) FROM r)
"""
STANDARD_SCALE_SQL = "WITH r AS (SELECT * FROM order_lines WHERE days_since_prior IS NOT NULL) " + STANDARD_SCALE_SQL

CHUNK_BY_SIZE_SQL = """
SELECT ordinal, line_id, ordinal // 10 + 1 AS chunk_no, printf('chunk_%04d.csv', ordinal // 10 + 1) AS chunk_name
FROM (SELECT line_id, CAST(row_number() OVER (ORDER BY line_id) - 1 AS BIGINT) AS ordinal FROM order_lines)"""

CHUNK_FIXED_COUNT_SQL = """
WITH o AS (SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS ordinal FROM order_lines),
     n AS (SELECT count(*) AS n FROM order_lines),
     slots AS (SELECT i, j FROM range(1, 51) t(i), range(0, 10) s(j))
SELECT 'order_lines_part' || CAST(i AS VARCHAR) || '.csv' AS file_name, CAST(j AS INTEGER) AS j, o.line_id
FROM slots, n JOIN o ON o.ordinal = ((slots.i - 1) * 10 + slots.j) % n.n"""
