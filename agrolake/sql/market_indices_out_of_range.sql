-- Quality check market_indices_out_of_range.
WITH counted AS (
    SELECT count(*) AS failed_rows FROM daily_market_prices
    WHERE indice_penurie NOT BETWEEN 0 AND 5 OR indice_volatilite_prix NOT BETWEEN 0 AND 5
)
SELECT 'market_indices_out_of_range' AS check_name, 'warning' AS severity,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows
FROM counted
