-- action_totals
SELECT COALESCE(sum(qty_to_order), CAST(0 AS DOUBLE)) AS units_to_order,
       COALESCE(sum(qty_to_reduce), CAST(0 AS DOUBLE)) AS units_to_reduce,
       COALESCE(sum(qty_to_order), CAST(0 AS DOUBLE)) + COALESCE(sum(qty_to_reduce), CAST(0 AS DOUBLE)) AS units_to_adjust
FROM inventory
