"""The indicator series tracked by the panel, and its default year range."""

from typing import NamedTuple


class Indicator(NamedTuple):
    """A measure's column name, source series code, theme and display label."""

    measure: str
    code: str
    theme: str
    label: str


TRACKED = (
    Indicator(
        "gdp_pc_growth",
        "NY.GDP.PCAP.KD.ZG",
        "growth_macro",
        "Yearly growth of output per head (%)",
    ),
    Indicator(
        "gdp_growth", "NY.GDP.MKTP.KD.ZG", "growth_macro", "Yearly growth of output (%)"
    ),
    Indicator(
        "inflation",
        "FP.CPI.TOTL.ZG",
        "growth_macro",
        "Yearly rise of consumer prices (%)",
    ),
    Indicator(
        "gov_debt_gdp",
        "GC.DOD.TOTL.GD.ZS",
        "internal_risk",
        "Public debt against output (%)",
    ),
    Indicator(
        "ext_debt_gni",
        "DT.DOD.DECT.GN.ZS",
        "external_risk",
        "Foreign debt against national income (%)",
    ),
    Indicator(
        "debt_service_exports",
        "DT.TDS.DECT.EX.ZS",
        "external_risk",
        "Debt payments against exports (%)",
    ),
    Indicator(
        "reserves_months_imports",
        "FI.RES.TOTL.MO",
        "external_risk",
        "Imports that reserves cover (months)",
    ),
    Indicator(
        "unemployment",
        "SL.UEM.TOTL.ZS",
        "support",
        "Share of the workforce without a job (%)",
    ),
    Indicator(
        "trade_gdp",
        "NE.TRD.GNFS.ZS",
        "support",
        "Exports and imports against output (%)",
    ),
    Indicator(
        "fdi_inflows_gdp",
        "BX.KLT.DINV.WD.GD.ZS",
        "support",
        "Direct investment from abroad against output (%)",
    ),
    Indicator(
        "internet_users",
        "IT.NET.USER.ZS",
        "support",
        "Share of people who are online (%)",
    ),
)

MEASURE_CODES = {indicator.measure: indicator.code for indicator in TRACKED}
MEASURES = tuple(MEASURE_CODES)
TRACKED_CODES = tuple(MEASURE_CODES.values())

# Core measures also get lag and first-difference features.
CORE_MEASURES = MEASURES[:7]
FEATURES = (
    *MEASURES,
    *(f"lag_{m}" for m in CORE_MEASURES),
    *(f"d_{m}" for m in CORE_MEASURES),
)
TARGET = "target_gdp_pc_growth_next_year"

FIRST_YEAR = 2020
LAST_YEAR = 2025

# Natural key of an observation within a single load of the raw table.
OBSERVATION_KEY = ("country_iso3", "year", "indicator_code")
