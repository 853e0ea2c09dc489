-- Quality check farm_duplicate_business_key.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM (
        SELECT parcelle_id, date_obs FROM daily_farm_performance
        GROUP BY parcelle_id, date_obs HAVING count(*) > 1)
)
SELECT 'farm_duplicate_business_key' AS check_name, 'error' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
