, ordered AS (SELECT DISTINCT po_number, sku_id FROM po WHERE po_number IS NOT NULL),
total AS (SELECT count(DISTINCT po_number) AS n FROM ordered),
common AS (SELECT sku_id, count(*) AS orders FROM ordered GROUP BY sku_id HAVING count(*) >= 10),
member AS (SELECT po_number, sku_id FROM ordered WHERE sku_id IN (SELECT sku_id FROM common)),
subset AS (
  SELECT * FROM (
    WITH RECURSIVE grown AS (
      SELECT po_number, [sku_id] AS skus, sku_id AS last FROM member
      UNION ALL
      SELECT g.po_number, list_append(g.skus, m.sku_id), m.sku_id FROM grown g JOIN member m ON m.po_number = g.po_number AND m.sku_id > g.last
    )
    SELECT skus, count(*) AS orders FROM grown WHERE len(skus) > 1 GROUP BY skus HAVING count(*) >= 10
  )
),
chance AS (
  SELECT skus, product(c.orders / n) AS share
  FROM (SELECT skus, unnest(skus) AS sku_id FROM subset) JOIN common c USING (sku_id), total GROUP BY skus
)
-- skus_ordered_together: all subsets of every order, counted
SELECT skus, orders, 100 * orders / n AS order_share_pct, orders / n / share AS lift
FROM subset JOIN chance USING (skus), total
