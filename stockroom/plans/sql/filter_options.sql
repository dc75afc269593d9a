-- filter_options
SELECT 'category' AS dimension, category AS value FROM product
UNION SELECT 'inventory_status', inventory_status FROM inventory
UNION SELECT 'abc_classification', abc_classification FROM inventory
UNION SELECT 'brand', brand FROM inventory
