-- The yearly crop history of every file, with region ids, unit slips corrected and single gaps filled.
WITH files AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM crop_files)),
cells AS (
    SELECT n, file_name, region, CAST(right(cell, 4) AS INTEGER) AS annee, left(cell, -5) AS measure,
           CASE WHEN regexp_full_match(text, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(text, ',', '.') AS DOUBLE) END AS v
    FROM (FROM files UNPIVOT INCLUDE NULLS (text FOR cell IN (COLUMNS('^(superf_ha|rdt_kg_ha|prod_tonn)_[0-9]{4}$'))))
),
years AS (
    SELECT file_name, annee,
           CASE region
               WHEN 'K' || chr(381) || 'dougou' THEN 'Kédougou'
               WHEN 'S' || chr(381) || 'dhiou' THEN 'Sédhiou'
               WHEN 'Thi' || chr(143) || 's' THEN 'Thiès'
               ELSE region
           END AS region,
           max(v) FILTER (measure = 'superf_ha') AS s,
           max(v) FILTER (measure = 'rdt_kg_ha') AS r,
           max(v) FILTER (measure = 'prod_tonn') AS p
    FROM cells GROUP BY n, file_name, region, annee
),
slips AS (
    SELECT *, CASE WHEN s * r / 1000 > 0 THEN list_filter(
        [0.001::DOUBLE, 0.01, 0.1, 10, 100, 1000], lambda k: p / (s * r / 1000 * k) BETWEEN 0.9 AND 1.1)[1] END AS slip
    FROM years
),
names AS (
    SELECT replace(strip_accents(lower(regexp_replace(nom_region, '^\s+|\s+$', '', 'g'))), '-', ' ') AS name, min(id) AS region_id
    FROM regions GROUP BY ALL
),
repaired AS (
    SELECT *,
           CASE WHEN s IS NULL AND r <> 0 THEN p * 1000 / r ELSE s END AS superficie_ha,
           CASE WHEN r IS NULL AND s <> 0 THEN p * 1000 / s ELSE r END AS rendement_kg_ha,
           CASE WHEN slip IS NOT NULL THEN p / slip WHEN p IS NULL THEN s * r / 1000 ELSE p END AS production_tonnes
    FROM slips
)
SELECT file_name, region, region_id, split_part(file_name, '-', 1) AS culture, annee,
       superficie_ha, rendement_kg_ha, production_tonnes,
       CASE WHEN slip IS NOT NULL THEN 'unit'
            WHEN (s IS NULL OR r IS NULL OR p IS NULL) AND superficie_ha IS NOT NULL AND rendement_kg_ha IS NOT NULL
                 AND production_tonnes IS NOT NULL THEN 'filled' END AS repair
FROM repaired
LEFT JOIN names ON name = replace(strip_accents(lower(regexp_replace(region, '^\s+|\s+$', '', 'g'))), '-', ' ')
