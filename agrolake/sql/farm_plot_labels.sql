-- Sequential plot labels in id order, from PARC-1001.
SELECT id, 'PARC-' || CAST(1000 + row_number() OVER (ORDER BY id) AS VARCHAR) AS label
FROM daily_farm_performance
