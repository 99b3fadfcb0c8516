"""Table and column descriptions for the raw tables and models, stored as comments in the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from macropanel.indicators import CORE_MEASURES, TARGET, TRACKED


@dataclass(frozen=True)
class TableDescription:
    """The medallion layer, description and column comments of a table or view."""

    layer: Literal["bronze", "silver", "gold"]
    text: str
    columns: Mapping[str, str]


_COUNTRY_CODE_COMMENT = "The source's code for the country."
_YEAR_COMMENTS = {"year": "The calendar year that the figures refer to."}
_PANEL_KEY_COMMENTS = {"country_code": _COUNTRY_CODE_COMMENT, **_YEAR_COMMENTS}
_LOAD_METADATA_COMMENTS = {
    "load_ts": "When the ingest run that brought the row began.",
    "run_id": "The id of that ingest run.",
}
_DATE_LOADED_COMMENTS = {
    "date_loaded": "The UTC day of the load that the row comes from."
}
_COUNTRY_COMMENTS = {
    "country_name": "The country's name as the source spells it.",
    "region": "The world region that the source counts the country to.",
    "income_level": "The source's class for the country's income per head.",
    "lending_type": "The terms on which the country may borrow from development lenders.",
    "capital_city": "The name of the capital.",
    "capital_lat": "The capital's latitude in degrees north, unchecked.",
    "capital_lon": "The capital's longitude in degrees east, unchecked.",
}
_OBSERVATION_COMMENTS = {
    **_YEAR_COMMENTS,
    "indicator_code": "The source's code for the series.",
    "indicator_name": "The source's title for the series.",
    "value": "The figure in the unit of its series, or null if the source has none.",
}
_MEASURE_LABELS = {indicator.measure: indicator.label for indicator in TRACKED}
_PANEL_COMMENTS = {
    **_PANEL_KEY_COMMENTS,
    **{measure: f"{label}." for measure, label in _MEASURE_LABELS.items()},
    **_DATE_LOADED_COMMENTS,
}
_FEATURE_COMMENTS = {
    **_PANEL_COMMENTS,
    **{
        f"lag_{name}": f"{_MEASURE_LABELS[name]}, in the country's previous row."
        for name in CORE_MEASURES
    },
    **{
        f"d_{name}": f"{_MEASURE_LABELS[name]}, as the change since the country's previous row."
        for name in CORE_MEASURES
    },
}

DESCRIPTIONS = {
    "raw_countries": TableDescription(
        "bronze",
        "Every country list that was ever loaded, one after the other.",
        {
            "country_iso3": _COUNTRY_CODE_COMMENT,
            "country_iso2": "A two-letter code, which need not be unique.",
            **_COUNTRY_COMMENTS,
            **_LOAD_METADATA_COMMENTS,
        },
    ),
    "raw_indicators": TableDescription(
        "bronze",
        "Every observation that was ever loaded, with its revisions and repeats.",
        {
            "country_iso3": _COUNTRY_CODE_COMMENT,
            **_OBSERVATION_COMMENTS,
            "country_name": _COUNTRY_COMMENTS["country_name"],
            **_LOAD_METADATA_COMMENTS,
        },
    ),
    "staged_countries": TableDescription(
        "silver",
        "The country list of the latest load.",
        {
            "country_code": _COUNTRY_CODE_COMMENT,
            **_COUNTRY_COMMENTS,
            **_DATE_LOADED_COMMENTS,
        },
    ),
    "staged_indicators": TableDescription(
        "silver",
        "The observations of the latest load.",
        {
            "country_code": _COUNTRY_CODE_COMMENT,
            **_OBSERVATION_COMMENTS,
            **_DATE_LOADED_COMMENTS,
        },
    ),
    "country_year_wide": TableDescription(
        "silver",
        "One row per country and year with the tracked measures; of repeats the greatest counts.",
        _PANEL_COMMENTS,
    ),
    "country_year_features": TableDescription(
        "silver",
        "The panel with the previous value and the change of each core measure.",
        _FEATURE_COMMENTS,
    ),
    "growth_targets": TableDescription(
        "gold",
        "The rows to train forecasts on: those whose next growth per head is known.",
        {
            **_FEATURE_COMMENTS,
            TARGET: f"{_MEASURE_LABELS['gdp_pc_growth']}, in the country's next row.",
        },
    ),
    "risk_scores": TableDescription(
        "gold",
        "Each country's sovereign risk from 0 to 100, by how its measures rank within the year.",
        {
            **_PANEL_KEY_COMMENTS,
            **_DATE_LOADED_COMMENTS,
            "internal_components": "How many of the two measures of internal risk are known.",
            "external_components": "How many of the three measures of external risk are known.",
            "risk_internal_score": "The mean percentile of inflation and public debt.",
            "risk_external_score": "The mean percentile of foreign debt, debt service and lack of reserves.",
            "overall_components": "How many of all five measures of risk are known.",
            "risk_overall_score": "The mean of the internal and the external score, as far as they exist.",
            "high_risk_flag": "1 if the band is High, else 0; null if too few measures are known.",
            "risk_band": "Low, Medium or High by the overall score, or Insufficient data.",
        },
    ),
}
