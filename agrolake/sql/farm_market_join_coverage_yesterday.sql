-- Quality check farm_market_join_coverage_yesterday.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_farm_performance f
    WHERE f.date_obs = DATE '2025-06-30'
      AND NOT EXISTS (
        SELECT 1 FROM daily_market_prices m
        WHERE m.region = f.region AND m.culture = f.culture AND m.date_prix = f.date_obs)
)
SELECT 'farm_market_join_coverage_yesterday' AS check_name, 'warning' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
