-- monthly_accuracy_trend
, m AS (SELECT month, CAST(100 AS DOUBLE) - avg(ape) AS v FROM detail GROUP BY month)
, t AS (
  SELECT a.month, a.v, b.v AS prev FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
),
c AS (
  SELECT month, v, prev,
         CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (v - prev) / abs(prev) * CAST(100 AS DOUBLE) END AS change_pct
  FROM t
)
SELECT month, v AS accuracy_pct, prev AS previous_pct, change_pct,
       CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'neutral' END AS trend
FROM c ORDER BY month
