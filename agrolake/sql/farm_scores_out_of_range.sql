-- Quality check farm_scores_out_of_range.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_farm_performance
    WHERE stress_hydrique_score NOT BETWEEN 0 AND 5 OR risque_maladie_score NOT BETWEEN 0 AND 5
       OR fertilite_sol_score NOT BETWEEN 0 AND 10 OR score_sante_culture NOT BETWEEN 0 AND 10
)
SELECT 'farm_scores_out_of_range' AS check_name, 'warning' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
