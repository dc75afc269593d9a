-- sales_revisions
, old_figures AS (
  SELECT k AS sku_id, month_label, sum(COALESCE(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END, 0)) AS qty
  FROM (SELECT trim(sku_id, E' \t\n ') AS k, month_label, trim(cell, E' \t\n ') AS t
        FROM (SELECT * FROM (SELECT sku_id, COLUMNS('.*_2[0-9]$') FROM sales_wide) UNPIVOT INCLUDE NULLS (cell FOR month_label IN (COLUMNS(* EXCLUDE (sku_id))))))
  GROUP BY ALL
),
new_figures AS (
  SELECT k AS sku_id, month_label, sum(COALESCE(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(t, ',', '') AS DOUBLE) END, 0)) AS qty
  FROM (SELECT trim(sku_id, E' \t\n ') AS k, month_label, trim(cell, E' \t\n ') AS t
        FROM (SELECT * FROM (SELECT sku_id, COLUMNS('.*_2[0-9]$') FROM sales_wide_later) UNPIVOT INCLUDE NULLS (cell FOR month_label IN (COLUMNS(* EXCLUDE (sku_id))))))
  GROUP BY ALL
)
SELECT sku_id, CAST(strptime('01_' || month_label, '%d_%b_%y') AS DATE) AS month, o.qty AS old_qty, n.qty AS new_qty,
       CASE WHEN o.qty IS NULL THEN 'added' WHEN n.qty IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old_figures o FULL JOIN new_figures n USING (sku_id, month_label)
WHERE o.qty IS DISTINCT FROM n.qty
