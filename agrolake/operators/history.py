"""Historical crop statistics: bronze unpivot, territorial enrichment, climate indicators.

The chain is crop files → bronze (one row per region, crop and year) → silver (region,
infrastructure and subsidy attributes) → row-level gold (regional climate and three indicators)
→ regional gold (per-region means). No step drops a row: unmatched joins leave NULLs, and
repeated territorial keys multiply rows, exactly as a left join does.

The region and climate dimensions are bounded by the number of regions, so they are broadcast;
infrastructure and subsidy tables are left to the planner's size check (broadcast when under
``spark.sql.autoBroadcastJoinThreshold``, sort-merge otherwise).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.numbers import plain_number, ratio
from agrolake.functions.regions import CLIMATE_REGION_ACCENTS, CROP_FILE_REGION_FIXES
from agrolake.schemas import CLIMATE_MEASURES, CROP_YEARS

# Bronze measure columns and the yearly column prefixes they come from.
YEARLY_MEASURES = (
    ("superficie_ha", "superf_ha_"),
    ("rendement_kg_ha", "rdt_kg_ha_"),
    ("production_tonnes", "prod_tonn_"),
)

BRONZE_COLUMNS = [
    "region",
    "culture",
    "annee",
    "superficie_ha",
    "rendement_kg_ha",
    "production_tonnes",
]

SILVER_COLUMNS = [
    *BRONZE_COLUMNS,
    "region_id",
    "nom_region",
    "code_region",
    "zone_agro_ecologique",
    "pluviometrie_moyenne",
    "population_rurale",
    "infra_id",
    "nb_forages",
    "nb_centres_stockage",
    "km_routes_rurales",
    "subvention_id",
    "montant_total_fcfa",
    "nb_beneficiaires",
    "type_subvention",
    "valeur_subvention_par_beneficiaire",
    "production_par_habitant_rural",
]

GOLD_COLUMNS = [
    "region",
    "culture",
    "annee",
    "region_id",
    "infra_id",
    "subvention_id",
    "production_tonnes",
    "rendement_kg_ha",
    "valeur_subvention_par_beneficiaire",
    "production_par_habitant_rural",
    "annual_avg_temp",
    "annual_avg_precip",
    "projected_precip_change_2050",
    "climate_risk_index",
    "climate_adjusted_yield",
    "economic_vulnerability_score",
]


def union_crops(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of several wide or bronze crop frames, matched by column name; repeats kept.

    Frames read from differently laid-out sources (a CSV folder, a landed table) may lack some
    yearly columns; those come out NULL.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def crop_of_file(file_name_col):
    """The crop named by a crop file: the file name up to its first ``-``."""
    return F.substring_index(file_name_col, "-", 1)


def fix_region_names(df: DataFrame, mapping: Mapping[str, str], column: str = "region") -> DataFrame:
    """Whole-value replacement of region spellings; every other value is left as it is."""
    return df.replace(dict(mapping), subset=[column])


def unpivot_years(
    wide: DataFrame, years: Sequence[int] = CROP_YEARS, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and year, all-empty years included, from a single scan.

    Yearly columns are picked by header name. The generator keeps the plan to one scan, where a
    union per year would scan the files once per year.
    """
    entries = [
        F.struct(
            F.lit(year).alias("annee"),
            *[F.col(f"{prefix}{year}").alias(name) for name, prefix in YEARLY_MEASURES],
        )
        for year in years
    ]
    return wide.select(
        *keep,
        F.col("region"),
        crop_of_file(F.col("file_name")).alias("culture"),
        F.inline(F.array(*entries)),
    )


def crop_bronze(
    wide: DataFrame,
    region_fixes: Mapping[str, str] = CROP_FILE_REGION_FIXES,
    years: Sequence[int] = CROP_YEARS,
    keep: Sequence[str] = (),
    number: Callable[[Column], Column] = plain_number,
) -> DataFrame:
    """Bronze crop rows: repaired region, crop, year and the three measures as doubles.

    ``keep`` names columns of ``wide`` that go ahead of them; ``number`` reads a cell.
    """
    long = unpivot_years(wide, years, keep)
    long = fix_region_names(long, region_fixes)
    return long.select(
        *keep,
        "region",
        "culture",
        F.col("annee").cast("int"),
        *[number(F.col(name)).alias(name) for name, _ in YEARLY_MEASURES],
    )


def production_gap(bronze: DataFrame) -> DataFrame:
    """Production recomputed from area and yield, and its absolute gap to the declared one."""
    computed = F.col("superficie_ha") * F.col("rendement_kg_ha") / 1000
    return bronze.withColumn("production_calculee", computed).withColumn(
        "ecart", F.abs(F.col("production_tonnes") - F.col("production_calculee"))
    )


def top_production_gaps(gaps: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest gap; NULL gaps last, ties by region, crop and year."""
    return gaps.orderBy(
        F.col("ecart").desc_nulls_last(), "region", "culture", "annee"
    ).limit(k)


def unmatched_regions(bronze: DataFrame, regions: DataFrame) -> DataFrame:
    """Bronze region values that equal no region name, with their bronze row counts.

    Counting first shrinks bronze to one row per distinct value before the anti-join.
    """
    counts = bronze.groupBy("region").agg(F.count(F.lit(1)).alias("bronze_rows"))
    names = F.broadcast(regions.select(F.col("nom_region")))
    return counts.join(names, counts["region"] == names["nom_region"], "left_anti")


def join_regions(crops: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join on ``region = nom_region``, adding the region's id and attributes."""
    dim = regions.select(
        F.col("id").alias("region_id"),
        "nom_region",
        "code_region",
        "zone_agro_ecologique",
        "pluviometrie_moyenne",
        "population_rurale",
    )
    return crops.join(F.broadcast(dim), crops["region"] == dim["nom_region"], "left")


def join_infrastructure(df: DataFrame, infrastructures: DataFrame) -> DataFrame:
    """Left join on (region_id, annee), adding the infrastructure row's id and counts."""
    dim = infrastructures.select(
        F.col("id").alias("infra_id"),
        F.col("region_id").alias("__i_region"),
        F.col("annee").alias("__i_annee"),
        "nb_forages",
        "nb_centres_stockage",
        "km_routes_rurales",
    )
    cond = (df["region_id"] == dim["__i_region"]) & (df["annee"] == dim["__i_annee"])
    return df.join(dim, cond, "left").drop("__i_region", "__i_annee")


def join_subsidies(df: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Left join on (region_id, annee), adding the subsidy row; repeated keys multiply rows."""
    dim = subsidies.select(
        F.col("id").alias("subvention_id"),
        F.col("region_id").alias("__s_region"),
        F.col("annee").alias("__s_annee"),
        "montant_total_fcfa",
        "nb_beneficiaires",
        "type_subvention",
    )
    cond = (df["region_id"] == dim["__s_region"]) & (df["annee"] == dim["__s_annee"])
    return df.join(dim, cond, "left").drop("__s_region", "__s_annee")


def crop_silver(
    bronze: DataFrame,
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Silver rows: bronze plus territorial attributes and two per-head ratios.

    ``keep`` names further columns of ``bronze`` that go ahead of them.
    """
    enriched = join_subsidies(
        join_infrastructure(join_regions(bronze, regions), infrastructures), subsidies
    )
    return enriched.select(
        *keep,
        *[c for c in SILVER_COLUMNS[:-2]],
        ratio(F.col("montant_total_fcfa"), F.col("nb_beneficiaires")).alias(
            "valeur_subvention_par_beneficiaire"
        ),
        ratio(F.col("production_tonnes"), F.col("population_rurale")).alias(
            "production_par_habitant_rural"
        ),
    )


def climate_rows(
    documents: DataFrame, accents: Mapping[str, str] = CLIMATE_REGION_ACCENTS
) -> DataFrame:
    """One row per top-level key of the keyed climate document, with its measures as doubles.

    The body is parsed once as VARIANT and read as ``map<string, variant>``. A document that is not
    one JSON object, or repeats a key, is an error. A measure that is missing, null or cannot be read
    as a number gives NULL, and a key whose value is not an object gives a row of NULLs.
    """
    entries = documents.select(
        F.explode(
            F.variant_get(F.parse_json(F.col("body")), "$", "map<string,variant>")
        ).alias("region", "__m")
    )
    rows = entries.select(
        "region",
        *[F.try_variant_get(F.col("__m"), f"$.{m}", "double").alias(m) for m in CLIMATE_MEASURES],
    )
    return fix_region_names(rows, accents)


def climate_indicators(df: DataFrame) -> DataFrame:
    """Climate risk, climate-adjusted yield and economic vulnerability, all double.

    risk = (1000 - precipitation)*0.3 + temperature*2 + |precipitation change 2050|*5
    adjusted yield = yield / (temperature / 25)
    vulnerability = (production per rural inhabitant / precipitation) * 100
    """
    risk = (
        (F.lit(1000.0) - F.col("annual_avg_precip")) * 0.3
        + F.col("annual_avg_temp") * 2
        + F.abs(F.col("projected_precip_change_2050")) * 5
    )
    adjusted = F.try_divide(F.col("rendement_kg_ha").cast("double"), F.col("annual_avg_temp") / 25)
    vulnerability = (
        F.try_divide(F.col("production_par_habitant_rural"), F.col("annual_avg_precip")) * 100
    )
    return (
        df.withColumn("climate_risk_index", risk)
        .withColumn("climate_adjusted_yield", adjusted)
        .withColumn("economic_vulnerability_score", vulnerability)
    )


def crop_gold_rows(silver: DataFrame, climate: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Row-level gold: silver rows with their region's climate and the three indicators.

    ``keep`` names further columns of ``silver`` that go ahead of them.
    """
    dim = climate.select(
        F.col("region").alias("__c_region"),
        "annual_avg_temp",
        "annual_avg_precip",
        "projected_precip_change_2050",
    )
    joined = silver.join(F.broadcast(dim), silver["region"] == dim["__c_region"], "left")
    return climate_indicators(joined).select(*keep, *GOLD_COLUMNS)


def regional_performance(gold: DataFrame) -> DataFrame:
    """Per region: unweighted means of production, climate risk and subsidy per beneficiary."""
    return gold.groupBy("region").agg(
        F.avg("production_tonnes").alias("avg_production"),
        F.avg("climate_risk_index").alias("avg_climate_risk"),
        F.avg("valeur_subvention_par_beneficiaire").alias("avg_subvention_efficiency"),
    )
