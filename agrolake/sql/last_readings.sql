-- The last ten readings, oldest first.
WITH messages AS (
    SELECT topic, "partition", "offset", "timestamp" AS broker_ts, value,
           regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
    FROM sensor_raw
),
parsed AS (
    SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN CAST(t AS JSON) END AS j
    FROM messages
),
checked AS (
    SELECT *, coalesce(j IS NOT NULL
             AND json_type(j) = 'OBJECT'
             AND NOT regexp_matches(t, ':\s*-?(NaN|Infinity)\s*[,}]')
             AND (json_type(j, '$.sequence') IS NULL OR json_type(j, '$.sequence') IN ('NULL', 'UBIGINT', 'BIGINT'))
             AND (json_type(j, '$.region') IS NULL OR json_type(j, '$.region') IN ('NULL', 'VARCHAR'))
             AND (json_type(j, '$.temperature_air') IS NULL OR json_type(j, '$.temperature_air') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.humidite_air') IS NULL OR json_type(j, '$.humidite_air') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.vitesse_vent') IS NULL OR json_type(j, '$.vitesse_vent') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.rayonnement_solaire') IS NULL OR json_type(j, '$.rayonnement_solaire') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.pluviometrie') IS NULL OR json_type(j, '$.pluviometrie') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.humidite_sol') IS NULL OR json_type(j, '$.humidite_sol') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.evapotranspiration') IS NULL OR json_type(j, '$.evapotranspiration') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.ph_sol') IS NULL OR json_type(j, '$.ph_sol') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.azote') IS NULL OR json_type(j, '$.azote') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.phosphore') IS NULL OR json_type(j, '$.phosphore') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.potassium') IS NULL OR json_type(j, '$.potassium') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.carbone_organique') IS NULL OR json_type(j, '$.carbone_organique') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.temperature_sol') IS NULL OR json_type(j, '$.temperature_sol') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.indice_stress_hydrique') IS NULL OR json_type(j, '$.indice_stress_hydrique') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
             AND (json_type(j, '$.is_anomaly') IS NULL OR json_type(j, '$.is_anomaly') IN ('NULL', 'BOOLEAN'))
             AND (json_type(j, '$.anomaly_types') IS NULL OR json_type(j, '$.anomaly_types') = 'NULL' OR (json_type(j, '$.anomaly_types') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(j, '$.anomaly_types[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
             AND (json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL' OR (json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') AND TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL))
             AND (json_type(j, '$.ingested_at') IS NULL OR json_type(j, '$.ingested_at') = 'NULL' OR (json_type(j, '$.ingested_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ingested_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') AND TRY_CAST(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) IS NOT NULL)), false) AS valid
    FROM parsed
),
readings AS (
    SELECT topic, "partition", "offset", broker_ts,
           CAST(json_extract(j, '$.sequence') AS BIGINT) AS sequence,
           json_extract_string(j, '$.region') AS region,
           CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS reading_ts,
           CAST(json_extract(j, '$.temperature_air') AS DOUBLE) AS temperature_air,
           CAST(json_extract(j, '$.humidite_air') AS DOUBLE) AS humidite_air,
           CAST(json_extract(j, '$.vitesse_vent') AS DOUBLE) AS vitesse_vent,
           CAST(json_extract(j, '$.rayonnement_solaire') AS DOUBLE) AS rayonnement_solaire,
           CAST(json_extract(j, '$.pluviometrie') AS DOUBLE) AS pluviometrie,
           CAST(json_extract(j, '$.humidite_sol') AS DOUBLE) AS humidite_sol,
           CAST(json_extract(j, '$.evapotranspiration') AS DOUBLE) AS evapotranspiration,
           CAST(json_extract(j, '$.ph_sol') AS DOUBLE) AS ph_sol,
           CAST(json_extract(j, '$.azote') AS DOUBLE) AS azote,
           CAST(json_extract(j, '$.phosphore') AS DOUBLE) AS phosphore,
           CAST(json_extract(j, '$.potassium') AS DOUBLE) AS potassium,
           CAST(json_extract(j, '$.carbone_organique') AS DOUBLE) AS carbone_organique,
           CAST(json_extract(j, '$.temperature_sol') AS DOUBLE) AS temperature_sol,
           CAST(json_extract(j, '$.indice_stress_hydrique') AS DOUBLE) AS indice_stress_hydrique,
           CAST(json_extract(j, '$.is_anomaly') AS BOOLEAN) AS is_anomaly,
           CASE WHEN json_type(j, '$.anomaly_types') = 'ARRAY'
                THEN CAST(json_extract_string(j, '$.anomaly_types[*]') AS VARCHAR[]) END AS anomaly_types,
           CAST(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at,
           value
    FROM checked WHERE valid
),
flagged AS (
    SELECT *, list_filter([
        CASE WHEN temperature_air > 38 THEN 'temperature_air_gt_38' END,
        CASE WHEN humidite_sol < 20 THEN 'humidite_sol_lt_20' END,
        CASE WHEN indice_stress_hydrique > 1.8 THEN 'indice_stress_hydrique_gt_1_8' END,
        CASE WHEN ph_sol < 5.5 OR ph_sol > 7.8 THEN 'ph_sol_out_of_range' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM readings
),
distinct_readings AS (
    SELECT * FROM readings WHERE sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY "partition", "offset") = 1
),
history AS (
    SELECT * FROM distinct_readings ORDER BY sequence DESC LIMIT 10000
)
SELECT sequence, region, reading_ts, temperature_air, humidite_sol, ph_sol, indice_stress_hydrique, is_anomaly FROM (SELECT * FROM distinct_readings ORDER BY sequence DESC LIMIT 10) ORDER BY sequence
