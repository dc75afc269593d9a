-- cover_histogram
, b AS (SELECT min(cover_months) AS lo, max(cover_months) AS hi FROM inventory WHERE cover_months IS NOT NULL),
x AS (
  SELECT CASE WHEN b.hi > b.lo THEN CAST(least(floor((i.cover_months - b.lo) / ((b.hi - b.lo) / CAST(30 AS DOUBLE))), 29) AS INTEGER)
              ELSE 0 END AS bin,
         b.lo, (b.hi - b.lo) / CAST(30 AS DOUBLE) AS w
  FROM inventory i CROSS JOIN b WHERE i.cover_months IS NOT NULL
)
SELECT bin, lo + bin * w AS bin_low, lo + (bin + 1) * w AS bin_high, count(*) AS rows
FROM x GROUP BY bin, lo, w ORDER BY bin
