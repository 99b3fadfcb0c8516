"""Risk scores from 0 to 100, based on each measure's percent rank across countries in a year."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import count_present, mean_present, weighted_mean_present
from macropanel.operators import percent_ranks

INTERNAL_MEASURES = ("inflation", "gov_debt_gdp")
EXTERNAL_MEASURES = ("ext_debt_gni", "debt_service_exports", "reserves_months_imports")
RISK_MEASURES = INTERNAL_MEASURES + EXTERNAL_MEASURES

# Higher values mean lower risk for these measures, so their subscores are inverted.
PROTECTIVE_MEASURES = ("gdp_growth", "reserves_months_imports")

# A country-year with fewer subscores gets a null flag and the UNRATED band.
MIN_COMPONENTS = 3
HIGH_RISK_THRESHOLD = 70
MEDIUM_RISK_THRESHOLD = 40
LOW, MEDIUM, HIGH, UNRATED = BANDS = ("Low", "Medium", "High", "Insufficient data")

# Component weights and the minimum number of external components for the weighted method.
DEBT_WEIGHT = 0.7
MACRO_STRESS_WEIGHT = 0.3
EXTERNAL_WEIGHTS = {
    "ext_debt_gni": 0.4,
    "debt_service_exports": 0.4,
    "reserves_months_imports": 0.2,
}
MIN_EXTERNAL_COMPONENTS = 2

# Scores are rounded to this many decimal places when compared for flags and rankings.
SCORE_DECIMALS = 6


def compute_subscores(
    wide: DataFrame,
    measures: Sequence[str] = RISK_MEASURES,
    *,
    within: Sequence[str] = ("year",),
    keep: Sequence[str] = (),
    rank: Callable[
        [DataFrame, Sequence[str], Sequence[str]], DataFrame
    ] = percent_ranks,
) -> DataFrame:
    """Replace each measure with its subscore. Nulls stay null, but rank below all other values."""
    ranks = rank(
        wide.select("country_code", *within, *keep, *measures), within, measures
    )
    return ranks.withColumns(
        {
            name: 100
            * (1 - F.col(name) if name in PROTECTIVE_MEASURES else F.col(name))
            for name in measures
        }
    )


def is_rated() -> Column:
    """Return whether a `score_risk` row has enough non-null measures for a flag and a risk band."""
    return F.col("overall_components") >= MIN_COMPONENTS


def score_risk(
    wide: DataFrame,
    *,
    within: Sequence[str] = ("year",),
    keep: Sequence[str] = ("date_loaded",),
) -> DataFrame:
    """Average the non-null subscores into internal and external scores, and those into an overall score."""
    overall = F.col("risk_overall_score")
    band = (
        F.when(~is_rated(), UNRATED)
        .when(overall >= HIGH_RISK_THRESHOLD, HIGH)
        .when(overall >= MEDIUM_RISK_THRESHOLD, MEDIUM)
    )
    return (
        compute_subscores(wide, within=within, keep=keep)
        .select(
            "country_code",
            *within,
            *keep,
            count_present(INTERNAL_MEASURES).alias("internal_components"),
            count_present(EXTERNAL_MEASURES).alias("external_components"),
            mean_present(INTERNAL_MEASURES).alias("risk_internal_score"),
            mean_present(EXTERNAL_MEASURES).alias("risk_external_score"),
            count_present(RISK_MEASURES).alias("overall_components"),
        )
        .withColumn(
            "risk_overall_score",
            mean_present(["risk_internal_score", "risk_external_score"]),
        )
        .withColumns(
            {
                "high_risk_flag": F.when(
                    is_rated(), (overall >= HIGH_RISK_THRESHOLD).cast("bigint")
                ),
                "risk_band": band.otherwise(LOW),
            }
        )
    )


def score_weighted_risk(wide: DataFrame) -> DataFrame:
    """Score risk with the stricter method: fixed weights, and null if required components are missing."""
    macro_stress = mean_present(["inflation", "gdp_growth"])
    internal = DEBT_WEIGHT * F.col("gov_debt_gdp") + MACRO_STRESS_WEIGHT * macro_stress
    has_min_coverage = count_present(EXTERNAL_MEASURES) >= MIN_EXTERNAL_COMPONENTS
    external = F.when(has_min_coverage, weighted_mean_present(EXTERNAL_WEIGHTS))

    def is_high_risk(kind: str) -> Column:
        return (
            (F.round(f"{kind}_risk_score", SCORE_DECIMALS) >= HIGH_RISK_THRESHOLD)
            .eqNullSafe(True)
            .cast("bigint")
        )

    return (
        compute_subscores(wide, ["gdp_growth", *RISK_MEASURES])
        .select(
            "country_code",
            "year",
            internal.alias("internal_risk_score"),
            external.alias("external_risk_score"),
        )
        .withColumn(
            "overall_risk_score",
            (F.col("internal_risk_score") + F.col("external_risk_score")) / 2,
        )
        .withColumns(
            {
                f"high_{kind}_risk_flag": is_high_risk(kind)
                for kind in ("internal", "external", "overall")
            }
        )
        .withColumn(
            "coverage_flag",
            F.when(F.col("overall_risk_score").isNull(), "LOW_COVERAGE"),
        )
    )
