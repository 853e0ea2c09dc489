-- The quality report of 2025-07-01 01:30:00 UTC on the rows that had arrived by then.
WITH farm AS (SELECT * FROM daily_farm_performance WHERE created_at <= TIMESTAMPTZ '2025-07-01 01:30:00+00'),
market AS (SELECT * FROM daily_market_prices WHERE created_at <= TIMESTAMPTZ '2025-07-01 01:30:00+00'),
c_farm_null_critical_fields AS (
    SELECT count(*) AS failed_rows FROM farm
    WHERE parcelle_id IS NULL OR region IS NULL OR culture IS NULL OR date_obs IS NULL
),
c_market_null_critical_fields AS (
    SELECT count(*) AS failed_rows FROM market
    WHERE region IS NULL OR culture IS NULL OR date_prix IS NULL
),
c_farm_duplicate_business_key AS (
    SELECT count(*) AS failed_rows FROM (
        SELECT parcelle_id, date_obs FROM farm
        GROUP BY parcelle_id, date_obs HAVING count(*) > 1)
),
c_market_duplicate_business_key AS (
    SELECT count(*) AS failed_rows FROM (
        SELECT region, culture, date_prix FROM market
        GROUP BY region, culture, date_prix HAVING count(*) > 1)
),
c_farm_negative_values AS (
    SELECT count(*) AS failed_rows FROM farm
    WHERE surface_ha < 0 OR rendement_estime_kg_ha < 0 OR production_estimee_tonnes < 0
       OR biomasse_estimee < 0 OR besoin_eau_estime_mm < 0 OR cout_journalier_fcfa < 0
       OR revenu_estime_fcfa < 0
),
c_market_negative_values AS (
    SELECT count(*) AS failed_rows FROM market
    WHERE prix_kg_fcfa < 0 OR prix_tonne_fcfa < 0 OR demande_locale < 0
       OR offre_disponible_tonnes < 0 OR cout_transport_fcfa < 0 OR revenu_potentiel_fcfa < 0
),
c_farm_scores_out_of_range AS (
    SELECT count(*) AS failed_rows FROM farm
    WHERE stress_hydrique_score NOT BETWEEN 0 AND 5 OR risque_maladie_score NOT BETWEEN 0 AND 5
       OR fertilite_sol_score NOT BETWEEN 0 AND 10 OR score_sante_culture NOT BETWEEN 0 AND 10
),
c_market_indices_out_of_range AS (
    SELECT count(*) AS failed_rows FROM market
    WHERE indice_penurie NOT BETWEEN 0 AND 5 OR indice_volatilite_prix NOT BETWEEN 0 AND 5
),
c_price_kg_tonne_inconsistency AS (
    SELECT count(*) AS failed_rows FROM market
    WHERE abs(prix_tonne_fcfa - prix_kg_fcfa * 1000) > 5000
),
c_farm_market_join_coverage_yesterday AS (
    SELECT count(*) AS failed_rows FROM farm f
    WHERE f.date_obs = DATE '2025-06-30'
      AND NOT EXISTS (
        SELECT 1 FROM market m
        WHERE m.region = f.region AND m.culture = f.culture AND m.date_prix = f.date_obs)
),
checks AS (
SELECT 'farm_null_critical_fields' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'parcelle_id, region, culture or date_obs is NULL' AS details FROM c_farm_null_critical_fields
UNION ALL
SELECT 'market_null_critical_fields' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'region, culture or date_prix is NULL' AS details FROM c_market_null_critical_fields
UNION ALL
SELECT 'farm_duplicate_business_key' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, '(parcelle_id, date_obs) groups with more than one row' AS details FROM c_farm_duplicate_business_key
UNION ALL
SELECT 'market_duplicate_business_key' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, '(region, culture, date_prix) groups with more than one row' AS details FROM c_market_duplicate_business_key
UNION ALL
SELECT 'farm_negative_values' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'a quantity, cost or revenue below 0' AS details FROM c_farm_negative_values
UNION ALL
SELECT 'market_negative_values' AS check_name, 'error' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'a price, quantity, cost or revenue below 0' AS details FROM c_market_negative_values
UNION ALL
SELECT 'farm_scores_out_of_range' AS check_name, 'warning' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'stress or disease score outside [0,5], fertility or health score outside [0,10]' AS details FROM c_farm_scores_out_of_range
UNION ALL
SELECT 'market_indices_out_of_range' AS check_name, 'warning' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'shortage or volatility index outside [0,5]' AS details FROM c_market_indices_out_of_range
UNION ALL
SELECT 'price_kg_tonne_inconsistency' AS check_name, 'warning' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, '|prix_tonne_fcfa - 1000 * prix_kg_fcfa| > 5000' AS details FROM c_price_kg_tonne_inconsistency
UNION ALL
SELECT 'farm_market_join_coverage_yesterday' AS check_name, 'warning' AS severity, CAST(failed_rows AS BIGINT) AS failed_rows, 'yesterday''s farm rows without a market row of the same region, crop and day' AS details FROM c_farm_market_join_coverage_yesterday
)
SELECT '20250701T013000Z' AS run_id, check_name, severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       failed_rows, details, TIMESTAMP '2025-07-01 01:30:00' AS created_at
FROM checks
