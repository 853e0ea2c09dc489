-- Pieces read, valid events, rejects and alerts over the whole field log.
WITH single_line_files AS (
    SELECT file_name FROM field_raw_lines GROUP BY file_name HAVING min(line_no) = max(line_no)
),
split AS (
    SELECT l.file_name, l.line_no,
           CASE WHEN s.file_name IS NOT NULL AND contains(l.line, '\n')
                THEN string_split(l.line, '\n') ELSE [l.line] END AS parts
    FROM field_raw_lines l LEFT JOIN single_line_files s ON l.file_name = s.file_name
),
numbered AS (
    SELECT file_name, line_no, parts, unnest(generate_series(1, len(parts))) AS i FROM split
),
pieces AS (
    SELECT file_name, line_no, CAST(i AS INTEGER) AS piece_no,
           regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS text
    FROM numbered
),
nonblank AS (
    SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM pieces WHERE text <> ''
),
checked AS (
    SELECT *, coalesce(j IS NOT NULL
             AND json_type(j) = 'OBJECT'
             AND NOT regexp_matches(text, ':\s*-?(NaN|Infinity)\s*[,}]')
             AND (json_type(j, '$.event_id') IS NULL OR json_type(j, '$.event_id') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.region') IS NULL OR json_type(j, '$.region') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.parcelle_id') IS NULL OR json_type(j, '$.parcelle_id') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.culture') IS NULL OR json_type(j, '$.culture') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.stade_croissance') IS NULL OR json_type(j, '$.stade_croissance') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.type_maladie') IS NULL OR json_type(j, '$.type_maladie') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.niveau_infestation') IS NULL OR json_type(j, '$.niveau_infestation') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.intervention_humaine') IS NULL OR json_type(j, '$.intervention_humaine') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.irrigation_active') IS NULL OR json_type(j, '$.irrigation_active') IN ('NULL', 'BOOLEAN'))
             AND (json_type(j, '$.presence_maladie') IS NULL OR json_type(j, '$.presence_maladie') IN ('NULL', 'BOOLEAN'))
             AND (json_type(j, '$.dose_irrigation_mm') IS NULL OR json_type(j, '$.dose_irrigation_mm') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.engrais_applique_kg') IS NULL OR json_type(j, '$.engrais_applique_kg') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL' OR (json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') AND TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL)), false) AS valid
    FROM nonblank
),
events AS (
    SELECT file_name, line_no, piece_no,
           json_extract_string(j, '$.event_id') AS event_id,
           json_extract_string(j, '$.region') AS region,
           json_extract_string(j, '$.parcelle_id') AS parcelle_id,
           json_extract_string(j, '$.culture') AS culture,
           json_extract_string(j, '$.stade_croissance') AS stade_croissance,
           CAST(json_extract(j, '$.irrigation_active') AS BOOLEAN) AS irrigation_active,
           CAST(json_extract(j, '$.dose_irrigation_mm') AS DOUBLE) AS dose_irrigation_mm,
           CAST(json_extract(j, '$.engrais_applique_kg') AS DOUBLE) AS engrais_applique_kg,
           CAST(json_extract(j, '$.presence_maladie') AS BOOLEAN) AS presence_maladie,
           json_extract_string(j, '$.type_maladie') AS type_maladie,
           json_extract_string(j, '$.niveau_infestation') AS niveau_infestation,
           json_extract_string(j, '$.intervention_humaine') AS intervention_humaine,
           CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
           text
    FROM checked WHERE valid
),
flagged AS (
    SELECT *, list_filter([
        CASE WHEN presence_maladie AND niveau_infestation = 'fort' THEN 'maladie_forte' END,
        CASE WHEN presence_maladie AND coalesce(intervention_humaine, '') = '' THEN 'maladie_sans_intervention' END,
        CASE WHEN presence_maladie AND intervention_humaine = 'aucune' THEN 'maladie_non_traitee' END,
        CASE WHEN dose_irrigation_mm > 25 THEN 'sur_irrigation' END,
        CASE WHEN engrais_applique_kg > 22 THEN 'sur_dose_engrais' END,
        CASE WHEN stade_croissance IN ('semis', 'croissance') AND NOT coalesce(irrigation_active, false)
             THEN 'stress_hydrique_potentiel' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM events
)
SELECT (SELECT count(*) FROM checked) AS lines_read,
       (SELECT count(*) FROM checked WHERE valid) AS valid_events,
       (SELECT count(*) FROM checked WHERE NOT valid) AS rejected_lines,
       (SELECT count(*) FROM flagged WHERE len(reasons) > 0) AS alerts_published
