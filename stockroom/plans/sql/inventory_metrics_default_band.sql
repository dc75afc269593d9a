-- inventory_metrics_default_band
SELECT sku_id, warehouse, stock_qty, avg_sales_3m, doi, cover_months,
       CASE WHEN cover_months < CAST(1.0 AS DOUBLE) THEN 'Need Replenishment'
            WHEN cover_months >= CAST(1.0 AS DOUBLE) AND cover_months <= CAST(1.5 AS DOUBLE) THEN 'Ideal'
            WHEN cover_months > CAST(1.5 AS DOUBLE) THEN 'High Stock' ELSE 'Unknown' END AS inventory_status,
       stock_value
FROM inventory
