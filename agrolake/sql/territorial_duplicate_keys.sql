-- Region-year keys carried by more than one infrastructure or subsidy row.
SELECT 'infrastructures' AS table_name, region_id, annee, count(*) AS row_count
FROM infrastructures GROUP BY region_id, annee HAVING count(*) > 1
UNION ALL
SELECT 'subventions_agricoles' AS table_name, region_id, annee, count(*) AS row_count
FROM subventions_agricoles GROUP BY region_id, annee HAVING count(*) > 1
