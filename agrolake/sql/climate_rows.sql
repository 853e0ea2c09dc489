-- One row per key of the climate document, three keys given their accents back.
WITH climate AS (
    SELECT CASE k WHEN 'Kedougou' THEN 'Kédougou' WHEN 'Sedhiou' THEN 'Sédhiou' WHEN 'Thies' THEN 'Thiès' ELSE k END AS region,
           TRY_CAST(json_extract(v, '$.annual_avg_temp') AS DOUBLE) AS annual_avg_temp,
           TRY_CAST(json_extract(v, '$.annual_avg_precip') AS DOUBLE) AS annual_avg_precip,
           TRY_CAST(json_extract(v, '$.annual_avg_humidity') AS DOUBLE) AS annual_avg_humidity,
           TRY_CAST(json_extract(v, '$.annual_avg_solar_rad') AS DOUBLE) AS annual_avg_solar_rad,
           TRY_CAST(json_extract(v, '$.annual_avg_wind_speed') AS DOUBLE) AS annual_avg_wind_speed,
           TRY_CAST(json_extract(v, '$.projected_temp_2050') AS DOUBLE) AS projected_temp_2050,
           TRY_CAST(json_extract(v, '$.projected_precip_change_2050') AS DOUBLE) AS projected_precip_change_2050,
           TRY_CAST(json_extract(v, '$.sea_level_rise_2100') AS DOUBLE) AS sea_level_rise_2100
    FROM (
        SELECT k, json_extract(body, '$."' || k || '"') AS v
        FROM (SELECT body, unnest(json_keys(body)) AS k FROM climate_documents)
    )
)
SELECT * FROM climate
