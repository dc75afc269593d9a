, sold AS (SELECT sku_id, month, sum(sales_qty) AS qty FROM sales_long GROUP BY ALL),
total AS (SELECT month, sum(qty) AS total FROM sold GROUP BY month),
adjusted AS (
  SELECT sku_id, month, CASE WHEN total > 0 THEN qty / total * (SELECT avg(total) FROM total) ELSE 0 END AS level
  FROM sold JOIN total USING (month)
),
split AS (
  SELECT b.sku_id, b.month, avg(a.level) FILTER (a.month < b.month) AS level_before, avg(a.level) FILTER (a.month >= b.month) AS level_after,
         var_pop(a.level) * count(*) AS whole,
         var_pop(a.level) FILTER (a.month < b.month) * count(*) FILTER (a.month < b.month)
           + var_pop(a.level) FILTER (a.month >= b.month) * count(*) FILTER (a.month >= b.month) AS parts
  FROM adjusted b JOIN adjusted a ON a.sku_id = b.sku_id
  GROUP BY b.sku_id, b.month
  HAVING count(*) FILTER (a.month < b.month) >= 3 AND count(*) FILTER (a.month >= b.month) >= 3
)
-- sales_level_breaks: every split of each SKU's months, compared in full
SELECT sku_id, month AS break_month, level_before, level_after
FROM split WHERE parts < 0.5 * whole AND whole > 1e-12
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY parts, month) = 1
