-- forecast_mape
SELECT avg(ape) AS mape,
       CASE WHEN avg(ape) > 0 THEN CAST(100 AS DOUBLE) - avg(ape) ELSE CAST(0 AS DOUBLE) END AS accuracy
FROM detail HAVING count(*) > 0
