-- status_distribution
SELECT inventory_status, count(*) AS rows,
       count(*) * CAST(100 AS DOUBLE) / sum(count(*)) OVER () AS share_pct
FROM inventory GROUP BY inventory_status ORDER BY rows DESC, inventory_status
