-- active_products
SELECT sku_id FROM active
