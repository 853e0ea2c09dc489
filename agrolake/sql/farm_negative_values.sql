-- Quality check farm_negative_values.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_farm_performance
    WHERE surface_ha < 0 OR rendement_estime_kg_ha < 0 OR production_estimee_tonnes < 0
       OR biomasse_estimee < 0 OR besoin_eau_estime_mm < 0 OR cout_journalier_fcfa < 0
       OR revenu_estime_fcfa < 0
)
SELECT 'farm_negative_values' AS check_name, 'error' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
