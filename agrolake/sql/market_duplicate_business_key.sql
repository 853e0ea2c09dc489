-- Quality check market_duplicate_business_key.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM (
        SELECT region, culture, date_prix FROM daily_market_prices
        GROUP BY region, culture, date_prix HAVING count(*) > 1)
)
SELECT 'market_duplicate_business_key' AS check_name, 'error' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
