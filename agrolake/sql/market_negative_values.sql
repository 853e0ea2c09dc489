-- Quality check market_negative_values.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_market_prices
    WHERE prix_kg_fcfa < 0 OR prix_tonne_fcfa < 0 OR demande_locale < 0
       OR offre_disponible_tonnes < 0 OR cout_transport_fcfa < 0 OR revenu_potentiel_fcfa < 0
)
SELECT 'market_negative_values' AS check_name, 'error' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
