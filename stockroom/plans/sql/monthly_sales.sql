-- monthly_sales
SELECT month, sum(sales_qty) AS sales_qty FROM sales_long GROUP BY month ORDER BY month
