"""Declared schemas of the input tables and of the layers the jobs write.

Inputs are read with these schemas rather than inferred, so a file with a drifted type fails at the
scan instead of silently changing a formula downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Years covered by the historical crop files.
CROP_YEARS = tuple(range(2003, 2013))

REGIONS = _struct(
    ("id", LongType()),
    ("nom_region", StringType()),
    ("code_region", StringType()),
    ("zone_agro_ecologique", StringType()),
    ("pluviometrie_moyenne", DoubleType()),
    ("population_rurale", IntegerType()),
)

INFRASTRUCTURES = _struct(
    ("id", LongType()),
    ("region_id", LongType()),
    ("annee", IntegerType()),
    ("nb_forages", IntegerType()),
    ("nb_centres_stockage", IntegerType()),
    ("km_routes_rurales", DoubleType()),
)

SUBVENTIONS = _struct(
    ("id", LongType()),
    ("region_id", LongType()),
    ("annee", IntegerType()),
    ("montant_total_fcfa", LongType()),
    ("nb_beneficiaires", IntegerType()),
    ("type_subvention", StringType()),
)

CLIMATE_DOCUMENTS = _struct(
    ("doc_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_name", StringType()),
    ("body", StringType()),
)

CROP_FILES = _struct(
    ("file_name", StringType()),
    ("region", StringType()),
    *[
        (f"{prefix}{year}", StringType())
        for year in CROP_YEARS
        for prefix in ("superf_ha_", "rdt_kg_ha_", "prod_tonn_")
    ],
)

FARM = _struct(
    ("id", LongType()),
    ("parcelle_id", StringType()),
    ("region", StringType()),
    ("culture", StringType()),
    ("date_obs", DateType()),
    ("surface_ha", DecimalType(10, 2)),
    ("rendement_estime_kg_ha", DecimalType(10, 2)),
    ("production_estimee_tonnes", DecimalType(10, 2)),
    ("biomasse_estimee", DecimalType(10, 2)),
    ("besoin_eau_estime_mm", DecimalType(10, 2)),
    ("stress_hydrique_score", DecimalType(5, 2)),
    ("fertilite_sol_score", DecimalType(5, 2)),
    ("risque_maladie_score", DecimalType(5, 2)),
    ("score_sante_culture", DecimalType(5, 2)),
    ("cout_journalier_fcfa", DecimalType(12, 2)),
    ("revenu_estime_fcfa", DecimalType(12, 2)),
    ("statut_culture", StringType()),
    ("created_at", TimestampType()),
)

MARKET = _struct(
    ("id", LongType()),
    ("region", StringType()),
    ("culture", StringType()),
    ("date_prix", DateType()),
    ("prix_kg_fcfa", DecimalType(10, 2)),
    ("prix_tonne_fcfa", DecimalType(12, 2)),
    ("demande_locale", DecimalType(10, 2)),
    ("offre_disponible_tonnes", DecimalType(10, 2)),
    ("indice_penurie", DecimalType(5, 2)),
    ("indice_volatilite_prix", DecimalType(5, 2)),
    ("cout_transport_fcfa", DecimalType(10, 2)),
    ("revenu_potentiel_fcfa", DecimalType(12, 2)),
    ("niveau_risque_marche", StringType()),
    ("created_at", TimestampType()),
)

# Kafka's record columns; the raw sensor table and the file-backed topics carry the same ones.
TOPIC_RECORD = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("value", StringType()),
)

FIELD_LINES = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# The fourteen measures of a sensor reading, in the order the sensor sends them.
SENSOR_MEASURES = (
    "temperature_air",
    "humidite_air",
    "vitesse_vent",
    "rayonnement_solaire",
    "pluviometrie",
    "humidite_sol",
    "evapotranspiration",
    "ph_sol",
    "azote",
    "phosphore",
    "potassium",
    "carbone_organique",
    "temperature_sol",
    "indice_stress_hydrique",
)

# The eight measures of each region in the climate document.
CLIMATE_MEASURES = (
    "annual_avg_temp",
    "annual_avg_precip",
    "annual_avg_humidity",
    "annual_avg_solar_rad",
    "annual_avg_wind_speed",
    "projected_temp_2050",
    "projected_precip_change_2050",
    "sea_level_rise_2100",
)

KPI_KEY = ("date_obs", "region", "culture", "parcelle_id")

KPI_ROW = _struct(
    ("date_obs", DateType()),
    ("region", StringType()),
    ("culture", StringType()),
    ("parcelle_id", StringType()),
    ("production_estimee_tonnes", DoubleType()),
    ("revenu_estime_fcfa", DoubleType()),
    ("revenu_potentiel_fcfa", DoubleType()),
    ("marge_estimee_fcfa", DoubleType()),
    ("risque_global_score", DoubleType()),
    ("score_sante_culture", DoubleType()),
    ("indice_penurie", DoubleType()),
    ("priorite_intervention", StringType()),
    ("created_at", TimestampType()),
)

KPI_TABLE_ROW = _struct(
    ("date_obs", DateType()),
    ("region", StringType()),
    ("culture", StringType()),
    ("parcelle_id", StringType()),
    ("production_estimee_tonnes", DecimalType(12, 2)),
    ("revenu_estime_fcfa", DecimalType(14, 2)),
    ("revenu_potentiel_fcfa", DecimalType(14, 2)),
    ("marge_estimee_fcfa", DecimalType(14, 2)),
    ("risque_global_score", DecimalType(8, 2)),
    ("score_sante_culture", DecimalType(8, 2)),
    ("indice_penurie", DecimalType(8, 2)),
    ("priorite_intervention", StringType()),
    ("created_at", TimestampType()),
)

QUALITY_RESULT = _struct(
    ("run_id", StringType()),
    ("check_name", StringType()),
    ("severity", StringType()),
    ("status", StringType()),
    ("failed_rows", LongType()),
    ("details", StringType()),
    ("created_at", TimestampType()),
)

STRING_ARRAY = ArrayType(StringType())
BOOLEAN = BooleanType()
