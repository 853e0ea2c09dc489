-- Bronze crop rows: ten per crop-file row, region spellings repaired, plain numerals only.
WITH bronze AS (
    SELECT CASE region
               WHEN 'K' || chr(381) || 'dougou' THEN 'Kédougou'
               WHEN 'S' || chr(381) || 'dhiou' THEN 'Sédhiou'
               WHEN 'Thi' || chr(143) || 's' THEN 'Thiès'
               ELSE region
           END AS region,
           culture, CAST(annee AS INTEGER) AS annee, superficie_ha, rendement_kg_ha, production_tonnes
    FROM (
    SELECT region, split_part(file_name, '-', 1) AS culture, 2003 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2003, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2003 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2003, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2003 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2003, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2003 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2004 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2004, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2004 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2004, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2004 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2004, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2004 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2005 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2005, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2005 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2005, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2005 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2005, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2005 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2006 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2006, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2006 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2006, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2006 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2006, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2006 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2007 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2007, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2007 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2007, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2007 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2007, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2007 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2008 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2008, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2008 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2008, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2008 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2008, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2008 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2009 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2009, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2009 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2009, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2009 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2009, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2009 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2010 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2010, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2010 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2010, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2010 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2010, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2010 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2011 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2011, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2011 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2011, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2011 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2011, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2011 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    UNION ALL
    SELECT region, split_part(file_name, '-', 1) AS culture, 2012 AS annee,
           CASE WHEN regexp_full_match(superf_ha_2012, '-?[0-9]+(\.[0-9]+)?') THEN CAST(superf_ha_2012 AS DOUBLE) END AS superficie_ha,
           CASE WHEN regexp_full_match(rdt_kg_ha_2012, '-?[0-9]+(\.[0-9]+)?') THEN CAST(rdt_kg_ha_2012 AS DOUBLE) END AS rendement_kg_ha,
           CASE WHEN regexp_full_match(prod_tonn_2012, '-?[0-9]+(\.[0-9]+)?') THEN CAST(prod_tonn_2012 AS DOUBLE) END AS production_tonnes
    FROM crop_files
    ) wide
)
SELECT region, culture, annee, superficie_ha, rendement_kg_ha, production_tonnes FROM bronze
