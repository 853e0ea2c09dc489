-- Rows of the territorial tables that break a key, reference or year rule; six rows always.
SELECT 'regions' AS table_name, 'nom_region_unique' AS rule,
       (SELECT count(*) FROM regions r WHERE r.nom_region IS NOT NULL
          AND (SELECT count(*) FROM regions o WHERE o.nom_region = r.nom_region) > 1) AS violations
UNION ALL
SELECT 'regions', 'code_region_unique',
       (SELECT count(*) FROM regions r WHERE r.code_region IS NOT NULL
          AND (SELECT count(*) FROM regions o WHERE o.code_region = r.code_region) > 1)
UNION ALL
SELECT 'infrastructures', 'region_fk',
       (SELECT count(*) FROM infrastructures t WHERE t.region_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.id = t.region_id))
UNION ALL
SELECT 'infrastructures', 'annee_range',
       (SELECT count(*) FROM infrastructures t WHERE t.annee IS NOT NULL AND t.annee NOT BETWEEN 2003 AND 2012)
UNION ALL
SELECT 'subventions_agricoles', 'region_fk',
       (SELECT count(*) FROM subventions_agricoles t WHERE t.region_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.id = t.region_id))
UNION ALL
SELECT 'subventions_agricoles', 'annee_range',
       (SELECT count(*) FROM subventions_agricoles t WHERE t.annee IS NOT NULL AND t.annee NOT BETWEEN 2003 AND 2012)
