-- recent_sales_months
SELECT month, CAST(row_number() OVER (ORDER BY month DESC) AS INTEGER) AS rank FROM recent
