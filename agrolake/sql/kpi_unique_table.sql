-- One rounded KPI row per business key, from the load of 2025-07-01 or else that of 2026-01-02, by arrival.
WITH kpi AS (
    SELECT
        f.id AS farm_id,
        m.id AS market_id,
        f.date_obs,
        f.region,
        f.culture,
        f.parcelle_id,
        CAST(f.production_estimee_tonnes AS DOUBLE) AS production_estimee_tonnes,
        CAST(f.revenu_estime_fcfa AS DOUBLE) AS revenu_estime_fcfa,
        CAST(m.revenu_potentiel_fcfa AS DOUBLE) AS revenu_potentiel_fcfa,
        CAST(f.revenu_estime_fcfa AS DOUBLE) + CAST(m.revenu_potentiel_fcfa AS DOUBLE)
            - CAST(f.cout_journalier_fcfa AS DOUBLE) - CAST(m.cout_transport_fcfa AS DOUBLE) AS marge_estimee_fcfa,
        CAST(f.risque_maladie_score AS DOUBLE) * CAST(0.4 AS DOUBLE)
            + CAST(f.stress_hydrique_score AS DOUBLE) * CAST(0.3 AS DOUBLE)
            + CAST(m.indice_volatilite_prix AS DOUBLE) * CAST(0.3 AS DOUBLE) AS risque_global_score,
        CAST(f.score_sante_culture AS DOUBLE) AS score_sante_culture,
        CAST(m.indice_penurie AS DOUBLE) AS indice_penurie,
        CASE WHEN greatest(f.created_at, m.created_at) <= TIMESTAMPTZ '2025-07-01 02:00:00+00' THEN TIMESTAMPTZ '2025-07-01 02:00:00+00'
             ELSE TIMESTAMPTZ '2026-01-02 02:00:00+00' END AS created_at
    FROM daily_farm_performance f
    JOIN daily_market_prices m
      ON f.region = m.region AND f.culture = m.culture AND f.date_obs = m.date_prix
    WHERE f.created_at <= TIMESTAMPTZ '2026-01-02 02:00:00+00' AND m.created_at <= TIMESTAMPTZ '2026-01-02 02:00:00+00'
),
prioritised AS (
    SELECT *,
        CASE
            WHEN risque_global_score >= 3.5 OR marge_estimee_fcfa < 0 THEN 'critique'
            WHEN risque_global_score >= 2.3 THEN 'surveillance'
            ELSE 'stable'
        END AS priorite_intervention
    FROM kpi
)
, chosen AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_obs, region, culture, parcelle_id ORDER BY created_at, farm_id, market_id) AS rn
    FROM prioritised
)
SELECT date_obs, region, culture, parcelle_id,
       CAST(round(CAST(CAST(production_estimee_tonnes AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS production_estimee_tonnes,
       CAST(round(CAST(CAST(revenu_estime_fcfa AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) AS revenu_estime_fcfa,
       CAST(round(CAST(CAST(revenu_potentiel_fcfa AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) AS revenu_potentiel_fcfa,
       CAST(round(CAST(CAST(marge_estimee_fcfa AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) AS marge_estimee_fcfa,
       CAST(round(CAST(CAST(risque_global_score AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) AS risque_global_score,
       CAST(round(CAST(CAST(score_sante_culture AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) AS score_sante_culture,
       CAST(round(CAST(CAST(indice_penurie AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) AS indice_penurie,
       priorite_intervention, created_at
FROM chosen WHERE rn = 1
