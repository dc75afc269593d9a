-- inventory_metrics
SELECT * FROM inventory
