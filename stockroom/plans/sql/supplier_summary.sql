-- supplier_summary
SELECT CAST(country AS VARCHAR) AS country, CAST(payment_terms AS VARCHAR) AS payment_terms, count(*) AS suppliers,
       count(*) * CAST(100 AS DOUBLE) / sum(count(*)) OVER () AS share_pct
FROM supplier_master GROUP BY 1, 2
