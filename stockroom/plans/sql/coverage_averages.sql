-- coverage_averages
SELECT avg(doi) AS avg_doi, avg(cover_months) AS avg_cover,
       avg(min_stock_level_month) AS avg_min_level, avg(max_stock_level_month) AS avg_max_level
FROM inventory
