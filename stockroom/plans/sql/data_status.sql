-- data_status
SELECT (SELECT count(*) FROM product) AS active_products,
       (SELECT count(*) FROM product) AS active_skus,
       (SELECT count(*) FROM sales_long) AS sales_records,
       (SELECT count(*) FROM po) AS po_records,
       (SELECT count(*) FROM supplier_master) AS suppliers,
       (SELECT count(*) FROM stock) AS stock_items
