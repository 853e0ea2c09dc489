-- Farm rows without a market row of exactly the same region, crop and day.
SELECT f.id, f.parcelle_id, f.region, f.culture, f.date_obs
FROM daily_farm_performance f
WHERE NOT EXISTS (
    SELECT 1 FROM daily_market_prices m
    WHERE m.region = f.region AND m.culture = f.culture AND m.date_prix = f.date_obs
)
