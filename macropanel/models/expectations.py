"""Data quality checks for the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.indicators import FIRST_YEAR, TARGET
from macropanel.models.panel import PANEL_KEY
from macropanel.models.risk import BANDS
from macropanel.quality import (
    AcceptedRange,
    AcceptedValues,
    Check,
    ExpressionIsTrue,
    NotNull,
    Relationships,
    Rule,
    Unique,
    UniqueCombination,
)

_RECENT_YEAR = {f"year_from_{FIRST_YEAR}": AcceptedRange("year", min_value=FIRST_YEAR)}


def build_checks(staged_countries: DataFrame | None) -> list[Check]:
    """Return the checks for every build: unique keys, non-null columns, referential integrity and value ranges.

    If `staged_countries` is None, the checks that depend on it report an error.
    """
    foreign_key_rules = {
        "known_country": Relationships("country_code", staged_countries, "country_code")
    }
    primary_key_rules = {
        **_not_null_rules(*PANEL_KEY),
        "unique_key": UniqueCombination(PANEL_KEY),
    }
    observation_key = (*PANEL_KEY, "indicator_code")
    return _checks(
        staged_countries={
            **_not_null_rules("country_code", "date_loaded"),
            "unique_key": Unique("country_code"),
        },
        staged_indicators={
            **_not_null_rules(*observation_key, "date_loaded"),
            **foreign_key_rules,
            "unique_key": UniqueCombination(observation_key),
        },
        country_year_wide={**primary_key_rules, **foreign_key_rules, **_RECENT_YEAR},
        country_year_features={
            **primary_key_rules,
            **foreign_key_rules,
            **_RECENT_YEAR,
        },
        growth_targets={**primary_key_rules, "not_null_target": NotNull(TARGET)},
        risk_scores={
            **primary_key_rules,
            "overall_score_range": AcceptedRange("risk_overall_score", 0, 100),
        },
    )


def release_checks(wide_df: DataFrame) -> list[Check]:
    """Return the additional checks to run before releasing the marts to forecasting and dashboards."""
    scores_in_range = " AND ".join(
        f"risk_{score_type}_score BETWEEN 0 AND 100"
        for score_type in ("internal", "external", "overall")
    )
    next_year_key = F.struct("country_code", (F.col("year") + 1).alias("year"))
    return _checks(
        feature_mart={
            "unique_key": UniqueCombination(PANEL_KEY),
            **_not_null_rules("region", "income_level"),
        },
        risk_scores={
            "score_range": ExpressionIsTrue(scores_in_range),
            "flag_values": AcceptedValues("high_risk_flag", (0, 1)),
            "band_values": AcceptedValues("risk_band", BANDS),
        },
        staged_indicators=_RECENT_YEAR,
        growth_targets={
            "not_null_target": NotNull(TARGET),
            "next_year_exists": Relationships(
                next_year_key, wide_df, F.struct(*PANEL_KEY)
            ),
        },
    )


def _not_null_rules(*columns: str) -> dict[str, Rule]:
    return {f"not_null_{column}": NotNull(column) for column in columns}


def _checks(**rules_by_model: Mapping[str, Rule]) -> list[Check]:
    return [
        Check(model, name, rule)
        for model, rules in rules_by_model.items()
        for name, rule in rules.items()
    ]
