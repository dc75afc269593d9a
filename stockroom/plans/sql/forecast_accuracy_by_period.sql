-- forecast_accuracy_by_period
, periods AS (
  SELECT 'last_3_months' AS period, CAST(month - INTERVAL 2 MONTH AS DATE) AS start_month, month AS end_month FROM latest
  UNION ALL SELECT 'last_6_months', CAST(month - INTERVAL 5 MONTH AS DATE), month FROM latest
  UNION ALL SELECT 'last_12_months', CAST(month - INTERVAL 11 MONTH AS DATE), month FROM latest
  UNION ALL SELECT 'year_to_date', CAST(date_trunc('year', month) AS DATE), month FROM latest
  UNION ALL SELECT 'all_time', CAST(NULL AS DATE), CAST(NULL AS DATE)
)
SELECT p.period, p.start_month, p.end_month, count(d.sku_id) AS matched_rows,
       avg(d.ape) AS overall_mape, avg(d.forecast_error) AS forecast_bias
FROM periods p LEFT JOIN detail d
  ON p.start_month IS NULL OR (d.month >= p.start_month AND d.month <= p.end_month)
GROUP BY p.period, p.start_month, p.end_month ORDER BY p.period
