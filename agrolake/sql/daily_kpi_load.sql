-- KPI rows of the farm and market rows dated after the 2025-09-30 mark.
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
        TIMESTAMP '2026-01-02 02:00:00' AS created_at
    FROM daily_farm_performance f
    JOIN daily_market_prices m
      ON f.region = m.region AND f.culture = m.culture AND f.date_obs = m.date_prix
    WHERE f.date_obs > DATE '2025-09-30' AND m.date_prix > DATE '2025-09-30'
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
SELECT date_obs, region, culture, parcelle_id, production_estimee_tonnes, revenu_estime_fcfa,
       revenu_potentiel_fcfa, marge_estimee_fcfa, risque_global_score, score_sante_culture,
       indice_penurie, priorite_intervention, created_at FROM prioritised
