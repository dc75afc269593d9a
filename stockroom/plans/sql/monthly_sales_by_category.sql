-- monthly_sales_by_category
SELECT c.category, s.month, sum(s.sales_qty) AS sales_qty, count(DISTINCT s.sku_id) AS skus
FROM sales_long s JOIN (SELECT DISTINCT sku_id, category FROM product) c ON c.sku_id = s.sku_id
GROUP BY c.category, s.month
