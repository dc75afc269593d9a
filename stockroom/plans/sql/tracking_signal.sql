-- tracking_signal
SELECT CASE WHEN sum(absolute_error) > 0 THEN sum(forecast_error) / sum(absolute_error) ELSE CAST(0 AS DOUBLE) END AS tracking_signal,
       count(*) AS matched_rows
FROM detail HAVING count(*) > 0
