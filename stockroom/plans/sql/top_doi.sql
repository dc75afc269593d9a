-- top_doi
SELECT CAST(row_number() OVER (ORDER BY doi DESC, sku_id ASC, stock_qty DESC) AS INTEGER) AS rank,
       sku_id, product_name, doi, cover_months, stock_qty
FROM inventory QUALIFY rank <= 10 ORDER BY rank
