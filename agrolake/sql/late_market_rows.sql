-- Market rows created after 02:00 UTC on the day after their date, when the load of that date ran.
SELECT id, region, culture, date_prix, created_at,
       CAST(date_diff('day', date_prix + 1, CAST(timezone('UTC', created_at) AS DATE)) AS INTEGER) AS days_late
FROM daily_market_prices
WHERE date_prix IS NOT NULL
  AND created_at IS NOT NULL
  AND timezone('UTC', created_at) > CAST(date_prix + 1 AS TIMESTAMP) + INTERVAL 2 HOUR
