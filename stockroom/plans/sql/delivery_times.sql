, delivered AS (
  SELECT sku_id, days, row_number() OVER (PARTITION BY sku_id ORDER BY days) AS nth, count(*) OVER (PARTITION BY sku_id) AS n
  FROM (SELECT sku_id, date_diff('day', CAST(order_date AS DATE), CAST(actual_delivery_date AS DATE)) AS days FROM po) WHERE days >= 0
),
lead AS (SELECT sku_id, max(lead_time_days) FILTER (lead_time_days >= 0) AS lead_time_days FROM product GROUP BY sku_id)
-- delivery_times: the n-th smallest of each SKU's delivery times
SELECT sku_id, count(*) AS delivered_lines, min(days) FILTER (100 * nth >= 50 * n) AS p50_days, min(days) FILTER (100 * nth >= 90 * n) AS p90_days,
       min(days) FILTER (100 * nth >= 95 * n) AS p95_days, any_value(lead_time_days) AS lead_time_days
FROM delivered LEFT JOIN lead USING (sku_id) GROUP BY sku_id
