-- Quality check price_kg_tonne_inconsistency.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_market_prices
    WHERE abs(prix_tonne_fcfa - prix_kg_fcfa * 1000) > 5000
)
SELECT 'price_kg_tonne_inconsistency' AS check_name, 'warning' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
