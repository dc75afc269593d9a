-- top_sellers
, tot AS (
  SELECT sku_id, sum(sales_qty) AS sales_qty FROM sales_long WHERE month IN (SELECT month FROM recent) GROUP BY sku_id
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY sales_qty DESC, sku_id ASC) AS INTEGER) AS rank, sku_id, sales_qty
  FROM tot WHERE (SELECT count(DISTINCT month) FROM sales_long) >= 3 QUALIFY rank <= 10
)
SELECT t.rank, t.sku_id, t.sales_qty, p.product_name, p.brand
FROM top t JOIN product p ON p.sku_id = t.sku_id ORDER BY t.rank, p.product_name
