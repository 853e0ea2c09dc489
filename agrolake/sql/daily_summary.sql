-- Every farm-market pair of equal region, crop and day, with margin, risk and priority, over all dates.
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
    
),
prioritised AS (
    SELECT *,
        CASE
            WHEN risque_global_score >= 3.5 OR marge_estimee_fcfa < 0 THEN 'critique'
            WHEN risque_global_score >= 2.3 THEN 'surveillance'
            ELSE 'stable'
        END AS priorite_intervention
    FROM kpi
),
grouped AS (
    SELECT date_obs, region, culture, priorite_intervention,
           count(*) AS nb_parcelles,
           CAST(sum(CAST(CAST(marge_estimee_fcfa AS VARCHAR) AS DECIMAL(28, 8))) * 100000000 AS HUGEINT) AS marge_s,
           count(marge_estimee_fcfa) AS marge_n,
           CAST(sum(CAST(CAST(risque_global_score AS VARCHAR) AS DECIMAL(28, 8))) * 100000000 AS HUGEINT) AS risque_s,
           count(risque_global_score) AS risque_n
    FROM prioritised
    GROUP BY ALL
)
-- Means are taken exactly in decimal: rounded half up to 12 places, then to 2.
SELECT date_obs, region, culture, priorite_intervention, nb_parcelles,
       CASE WHEN marge_n = 0 THEN NULL ELSE CAST(sign(sign(marge_s * 10000) * ((2 * abs(marge_s * 10000) + marge_n) // (2 * marge_n))) * ((2 * abs(sign(marge_s * 10000) * ((2 * abs(marge_s * 10000) + marge_n) // (2 * marge_n))) + 10000000000) // (2 * 10000000000)) AS DOUBLE) / 100 END AS marge_moyenne_fcfa,
       CASE WHEN risque_n = 0 THEN NULL ELSE CAST(sign(sign(risque_s * 10000) * ((2 * abs(risque_s * 10000) + risque_n) // (2 * risque_n))) * ((2 * abs(sign(risque_s * 10000) * ((2 * abs(risque_s * 10000) + risque_n) // (2 * risque_n))) + 10000000000) // (2 * 10000000000)) AS DOUBLE) / 100 END AS risque_moyen
FROM grouped
ORDER BY date_obs DESC, region, culture, priorite_intervention
