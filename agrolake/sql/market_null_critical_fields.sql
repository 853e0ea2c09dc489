-- Quality check market_null_critical_fields.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_market_prices
    WHERE region IS NULL OR culture IS NULL OR date_prix IS NULL
)
SELECT 'market_null_critical_fields' AS check_name, 'error' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
