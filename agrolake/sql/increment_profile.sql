-- Farm and market rows dated strictly after the 2025-09-30 mark.
SELECT DATE '2025-09-30' AS watermark,
       (SELECT count(*) FROM daily_farm_performance WHERE date_obs > DATE '2025-09-30') AS farm_candidates,
       (SELECT count(*) FROM daily_market_prices WHERE date_prix > DATE '2025-09-30') AS market_candidates
