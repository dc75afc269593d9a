, code AS (SELECT DISTINCT k FROM pm_t WHERE k IS NOT NULL),
fact AS (
  SELECT sku_id, count(*) AS n
  FROM (SELECT sku_id FROM sales_w UNION ALL SELECT sku_id FROM rofo_w UNION ALL SELECT sku_id FROM po_t UNION ALL SELECT sku_id FROM stock_t)
  WHERE sku_id NOT IN (SELECT k FROM code) GROUP BY 1
),
pair AS (
  SELECT f.sku_id, c.k, f.n, levenshtein(upper(f.sku_id), upper(c.k)) AS edits
  FROM fact f JOIN code c ON levenshtein(upper(f.sku_id), upper(c.k)) <= 1
)
-- sku_code_corrections: every unknown code beside every product code, the nearest ones kept
SELECT sku_id, k AS candidate_sku_id, CAST(edits AS INTEGER) AS edits, n AS fact_rows
FROM pair QUALIFY edits = min(edits) OVER (PARTITION BY sku_id)
