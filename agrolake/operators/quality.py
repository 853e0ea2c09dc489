"""Data-quality checks of the daily farm and market tables, their report and the gate.

A check has a name, a severity and yields one number, ``failed_rows``. Three kinds exist:

* row checks — a boolean Column per row; all row checks of a table are counted by one aggregate,
  so the table is scanned once however many checks it has;
* duplicate-key checks — the number of key groups holding more than one row (groups, not
  rows), a grouped count with map-side partial aggregation;
* the coverage check — yesterday's farm rows with no market row, a filtered anti-join.

The report has one row per check. The gate lists the failed checks of severity ``error``;
warnings never block a load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARNING = "warning"


def _any_below_zero(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def _any_outside(bounds: Sequence[tuple[str, float, float]]) -> Column:
    cond = None
    for c, low, high in bounds:
        term = F.coalesce(~F.col(c).between(low, high), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def _any_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


@dataclass(frozen=True)
class Check:
    """One quality check. ``table`` is ``farm`` or ``market``; ``kind`` is ``rows``,
    ``duplicate_key`` or ``coverage``."""

    name: str
    severity: str
    table: str
    kind: str
    details: str
    condition: Column | None = field(default=None, compare=False)
    keys: tuple[str, ...] = ()


FARM_MEASURES = (
    "surface_ha",
    "rendement_estime_kg_ha",
    "production_estimee_tonnes",
    "biomasse_estimee",
    "besoin_eau_estime_mm",
    "cout_journalier_fcfa",
    "revenu_estime_fcfa",
)
MARKET_MEASURES = (
    "prix_kg_fcfa",
    "prix_tonne_fcfa",
    "demande_locale",
    "offre_disponible_tonnes",
    "cout_transport_fcfa",
    "revenu_potentiel_fcfa",
)
PRICE_TOLERANCE_FCFA = 5000


def default_checks() -> list[Check]:
    """The ten nightly checks, in report order."""
    price_gap = F.abs(F.col("prix_tonne_fcfa") - F.col("prix_kg_fcfa") * 1000)
    return [
        Check(
            "farm_null_critical_fields", ERROR, "farm", "rows",
            "parcelle_id, region, culture or date_obs is NULL",
            _any_null(("parcelle_id", "region", "culture", "date_obs")),
        ),
        Check(
            "market_null_critical_fields", ERROR, "market", "rows",
            "region, culture or date_prix is NULL",
            _any_null(("region", "culture", "date_prix")),
        ),
        Check(
            "farm_duplicate_business_key", ERROR, "farm", "duplicate_key",
            "(parcelle_id, date_obs) groups with more than one row",
            keys=("parcelle_id", "date_obs"),
        ),
        Check(
            "market_duplicate_business_key", ERROR, "market", "duplicate_key",
            "(region, culture, date_prix) groups with more than one row",
            keys=("region", "culture", "date_prix"),
        ),
        Check(
            "farm_negative_values", ERROR, "farm", "rows",
            "a quantity, cost or revenue below 0", _any_below_zero(FARM_MEASURES),
        ),
        Check(
            "market_negative_values", ERROR, "market", "rows",
            "a price, quantity, cost or revenue below 0", _any_below_zero(MARKET_MEASURES),
        ),
        Check(
            "farm_scores_out_of_range", WARNING, "farm", "rows",
            "stress or disease score outside [0,5], fertility or health score outside [0,10]",
            _any_outside(
                (
                    ("stress_hydrique_score", 0, 5),
                    ("risque_maladie_score", 0, 5),
                    ("fertilite_sol_score", 0, 10),
                    ("score_sante_culture", 0, 10),
                )
            ),
        ),
        Check(
            "market_indices_out_of_range", WARNING, "market", "rows",
            "shortage or volatility index outside [0,5]",
            _any_outside((("indice_penurie", 0, 5), ("indice_volatilite_prix", 0, 5))),
        ),
        Check(
            "price_kg_tonne_inconsistency", WARNING, "market", "rows",
            f"|prix_tonne_fcfa - 1000 * prix_kg_fcfa| > {PRICE_TOLERANCE_FCFA}",
            F.coalesce(price_gap > PRICE_TOLERANCE_FCFA, F.lit(False)),
        ),
        Check(
            "farm_market_join_coverage_yesterday", WARNING, "farm", "coverage",
            "yesterday's farm rows without a market row of the same region, crop and day",
        ),
    ]


def unmatched_farm_rows(farm: DataFrame, market: DataFrame) -> DataFrame:
    """Farm rows with no market row of equal region, crop and day (NULL keys never match)."""
    prices = market.select(
        F.col("region").alias("__m_region"),
        F.col("culture").alias("__m_culture"),
        F.col("date_prix"),
    ).distinct()
    cond = (
        (farm["region"] == prices["__m_region"])
        & (farm["culture"] == prices["__m_culture"])
        & (farm["date_obs"] == prices["date_prix"])
    )
    return farm.join(prices, cond, "left_anti")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failed_rows")).select(
        F.lit(name).alias("check_name"), "failed_rows"
    )


def _failed_counts(
    checks: Sequence[Check], farm: DataFrame, market: DataFrame, today: date
) -> DataFrame:
    tables = {"farm": farm, "market": market}
    parts: list[DataFrame] = []
    for table_name, table in tables.items():
        row_checks = [c for c in checks if c.table == table_name and c.kind == "rows"]
        if row_checks:
            counts = table.agg(*[F.count_if(c.condition).alias(c.name) for c in row_checks])
            parts.append(
                counts.unpivot([], [c.name for c in row_checks], "check_name", "failed_rows")
            )
    for check in checks:
        if check.kind == "duplicate_key":
            groups = (
                tables[check.table]
                .groupBy(*check.keys)
                .agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1)
            )
            parts.append(_count(groups, check.name))
        elif check.kind == "coverage":
            yesterday = today - timedelta(days=1)
            day_farm = farm.where(F.col("date_obs") == F.lit(yesterday))
            day_market = market.where(F.col("date_prix") == F.lit(yesterday))
            parts.append(_count(unmatched_farm_rows(day_farm, day_market), check.name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("failed_rows").cast("bigint"))


def run_id_of(run_ts: datetime) -> str:
    """The run identifier: the UTC run time as ``YYYYMMDDTHHMMSSZ``."""
    return run_ts.strftime("%Y%m%dT%H%M%SZ")


def quality_report(
    farm: DataFrame,
    market: DataFrame,
    run_ts: datetime,
    today: date,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """One row per check: run_id, check_name, severity, status, failed_rows, details, created_at."""
    checks = list(checks or default_checks())
    counts = _failed_counts(checks, farm, market, today)
    meta = farm.sparkSession.createDataFrame(
        [(c.name, c.severity, c.details, i) for i, c in enumerate(checks)],
        "check_name string, severity string, details string, check_order int",
    )
    joined = counts.join(F.broadcast(meta), "check_name")
    return joined.orderBy("check_order").select(
        F.lit(run_id_of(run_ts)).alias("run_id"),
        "check_name",
        "severity",
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "failed_rows",
        "details",
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def single_check(
    name: str, farm: DataFrame, market: DataFrame, today: date | None = None
) -> DataFrame:
    """One check's row: check_name, severity, status, failed_rows."""
    check = next(c for c in default_checks() if c.name == name)
    counts = _failed_counts([check], farm, market, today or date.today())
    return counts.select(
        "check_name",
        F.lit(check.severity).alias("severity"),
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "failed_rows",
    )


def gate_failures(report: DataFrame) -> DataFrame:
    """Failed checks of severity ``error``: the reasons a load may not run."""
    return report.where((F.col("severity") == ERROR) & (F.col("failed_rows") > 0)).select(
        "check_name", "failed_rows"
    )


class QualityGateError(RuntimeError):
    """Raised after the report is stored when an error-severity check failed."""

    def __init__(self, failures: Sequence[tuple[str, int]]):
        self.failures = list(failures)
        listed = ", ".join(f"{name}={count}" for name, count in self.failures)
        super().__init__(f"quality gate failed: {listed}")


def enforce_gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming each failed error check as name=count.

    The failures are at most one row per check, so collecting them is bounded.
    """
    failures = [(r["check_name"], int(r["failed_rows"])) for r in gate_failures(report).collect()]
    if failures:
        raise QualityGateError(failures)
