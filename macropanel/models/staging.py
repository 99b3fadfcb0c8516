"""Staging models: the latest load of each raw table, with columns renamed for downstream models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import utc_date_sql
from macropanel.operators import deduplicate, latest_snapshot
from macropanel.project import Project


@dataclass(frozen=True)
class StagingModel:
    """A raw table's latest load, with a `country_code` key and a `date_loaded` column."""

    name: str
    raw_table: str
    attributes: Sequence[str]

    def read(self, project: Project) -> DataFrame:
        """Return the staged rows without publishing them."""
        return self.from_raw(project.table(self.raw_table))

    def from_raw(self, raw: DataFrame) -> DataFrame:
        """Stage the latest load of any DataFrame with the raw table's schema."""
        return self.from_load(latest_snapshot(raw))

    def from_load(self, load: DataFrame) -> DataFrame:
        """Stage a single load that the caller has already selected."""
        return load.filter("country_iso3 IS NOT NULL").selectExpr(*self._columns())

    def publish(self, project: Project) -> DataFrame:
        """Publish the model as a view, so it stays current as loads are appended to the raw table."""
        project.raw_table(self.raw_table)
        raw_name = project.warehouse.sql_name(self.raw_table)
        return project.warehouse.publish_view(
            self.name,
            f"SELECT {', '.join(self._columns())} FROM {raw_name}"
            f" WHERE load_ts = (SELECT max(load_ts) FROM {raw_name}) AND country_iso3 IS NOT NULL",
        )

    def _columns(self) -> list[str]:
        return [
            "country_iso3 AS country_code",
            *self.attributes,
            f"{utc_date_sql('load_ts')} AS date_loaded",
        ]


COUNTRIES = StagingModel(
    "staged_countries",
    "raw_countries",
    (
        "country_name",
        "region",
        "income_level",
        "lending_type",
        "capital_city",
        "capital_lat",
        "capital_lon",
    ),
)
INDICATORS = StagingModel(
    "staged_indicators",
    "raw_indicators",
    ("year", "indicator_code", "indicator_name", "value"),
)
STAGING_MODELS = {model.name: model for model in (COUNTRIES, INDICATORS)}


def deduplicate_countries(countries: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row of `attributes` per country: the first when sorted by them, with nulls last."""
    selected = countries.select("country_code", *attributes)
    return deduplicate(
        selected, ["country_code"], [F.asc_nulls_last(name) for name in attributes]
    )
