-- Farm rows created after 02:00 UTC on the day after their date, when the load of that date ran.
SELECT id, parcelle_id, date_obs, created_at,
       CAST(date_diff('day', date_obs + 1, CAST(timezone('UTC', created_at) AS DATE)) AS INTEGER) AS days_late
FROM daily_farm_performance
WHERE date_obs IS NOT NULL
  AND created_at IS NOT NULL
  AND timezone('UTC', created_at) > CAST(date_obs + 1 AS TIMESTAMP) + INTERVAL 2 HOUR
