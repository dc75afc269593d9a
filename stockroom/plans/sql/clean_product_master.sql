-- clean_product_master
SELECT * FROM product
