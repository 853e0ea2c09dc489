-- Cells of the 2025 price calendar (14 regions x 6 crops x 365 days) with no market row.
WITH grid AS (
    SELECT r.region, c.culture, CAST(d.day AS DATE) AS date_prix
    FROM (SELECT unnest(['Dakar', 'Diourbel', 'Fatick', 'Kaffrine', 'Kaolack', 'Kedougou', 'Kolda',
                         'Louga', 'Matam', 'Saint-Louis', 'Sedhiou', 'Tambacounda', 'Thies',
                         'Ziguinchor']) AS region) r,
         (SELECT unnest(['riz', 'mais', 'arachide', 'mil', 'tomate', 'oignon']) AS culture) c,
         (SELECT unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS day) d
)
SELECT g.region, g.culture, g.date_prix
FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM daily_market_prices m
    WHERE m.region = g.region AND m.culture = g.culture AND m.date_prix = g.date_prix
)
