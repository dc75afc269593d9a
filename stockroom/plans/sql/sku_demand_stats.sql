-- sku_demand_stats
SELECT sku_id, avg_sales_3m, sales_std FROM demand
