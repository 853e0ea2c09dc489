"""Named rules over columns and the ordered list of the ones that hold.

A rule is a reason code and a boolean Column. ``reasons`` turns a rule list into an
``array<string>`` of the codes whose condition is true, in list order; a condition that is NULL
does not fire. It stays one native expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    condition: Column


def reasons(rules: Sequence[Rule]) -> Column:
    """The codes of ``rules`` whose condition holds, in order; empty when none does."""
    codes = F.array(*[F.when(rule.condition, F.lit(rule.code)) for rule in rules])
    return F.array_compact(codes.cast("array<string>"))


def sensor_rules() -> list[Rule]:
    """The four sensor reading rules; all comparisons are strict."""
    temperature = F.col("temperature_air")
    soil = F.col("humidite_sol")
    stress = F.col("indice_stress_hydrique")
    ph = F.col("ph_sol")
    return [
        Rule("temperature_air_gt_38", temperature > 38),
        Rule("humidite_sol_lt_20", soil < 20),
        Rule("indice_stress_hydrique_gt_1_8", stress > 1.8),
        Rule("ph_sol_out_of_range", (ph < 5.5) | (ph > 7.8)),
    ]


def field_rules() -> list[Rule]:
    """The six field event rules.

    A missing or empty intervention and a missing irrigation flag are facts the rules react to,
    so those two are coalesced; any other NULL leaves its rule silent.
    """
    disease = F.col("presence_maladie")
    intervention = F.col("intervention_humaine")
    return [
        Rule("maladie_forte", disease & (F.col("niveau_infestation") == "fort")),
        Rule("maladie_sans_intervention", disease & (F.coalesce(intervention, F.lit("")) == "")),
        Rule("maladie_non_traitee", disease & (intervention == "aucune")),
        Rule("sur_irrigation", F.col("dose_irrigation_mm") > 25),
        Rule("sur_dose_engrais", F.col("engrais_applique_kg") > 22),
        Rule(
            "stress_hydrique_potentiel",
            F.col("stade_croissance").isin("semis", "croissance")
            & ~F.coalesce(F.col("irrigation_active"), F.lit(False)),
        ),
    ]
