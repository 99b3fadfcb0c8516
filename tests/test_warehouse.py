"""Tests for atomic table publishing, table discovery and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from macropanel.runtime import (
    discard_materialized,
    is_small,
    materialize,
    materialized,
    overridden,
    small_frame,
)
from macropanel.runtime.buckets import materialize_bucketed
from macropanel.runtime.scratch import get_shared_folder
from macropanel.sources.discovery import find_tables, find_tables_by_prefix
from macropanel.sources.warehouse import AppendOnlyTable, Warehouse
from tests.support.stops import reopen_with_fresh_catalog, stopped_while_writing
from tests.support.tables import get_query_plan, to_sorted_rows


def _get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize("location", [None, "", " "])
def test_warehouse_requires_location(spark, location):
    with pytest.raises(ValueError, match="target location"):
        Warehouse(spark, location)


def test_warehouse_rejects_database_with_different_location(spark, warehouse, tmp_path):
    Warehouse(spark, f"{warehouse.location}/", warehouse.database)
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_replace_updates_data_and_schema_without_affecting_existing_readers(
    spark, warehouse
):
    first_build_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", spark.range(5, 6))
    assert to_sorted_rows(warehouse.read("numbers")) == [(5,)]
    warehouse.replace("numbers", spark.range(1).selectExpr("'one' AS word"))
    assert to_sorted_rows(warehouse.read("numbers")) == [("one",)]
    assert to_sorted_rows(first_build_df) == [(0,), (1,)]


def test_only_replaced_builds_are_listed_for_cleanup(spark, warehouse):
    first_build_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", spark.range(3))
    log_table = AppendOnlyTable(warehouse, "log", "id bigint")
    log_table.append(spark.range(1))
    log_table.append(spark.range(1))
    assert warehouse.replaced_builds() == [f"file:{_get_table_dir(first_build_df)}"]


def test_interrupted_build_is_not_visible_to_readers(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with stopped_while_writing("numbers"):
        warehouse.replace("numbers", spark.range(7, 9))
    assert (
        to_sorted_rows(warehouse.read("numbers"))
        == to_sorted_rows(reopen_with_fresh_catalog(warehouse).read("numbers"))
        == [(0,)]
    )


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "team's tables"))
    warehouse.replace("numbers", spark.range(1))
    AppendOnlyTable(warehouse, "log", "id bigint").append(spark.range(1))
    reopened = reopen_with_fresh_catalog(warehouse)
    assert (
        to_sorted_rows(reopened.read("numbers"))
        == to_sorted_rows(AppendOnlyTable(reopened, "log", "id bigint").read())
        == [(0,)]
    )


def test_replace_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.sql_name("theirs"))
    with pytest.raises(ValueError, match="not published by a warehouse"):
        warehouse.replace("theirs", spark.range(5))
    assert to_sorted_rows(warehouse.read("theirs")) == [(0,)]


def test_append_with_batch_number_is_idempotent(spark, warehouse):
    log_table = AppendOnlyTable(warehouse, "log", "id bigint")
    assert to_sorted_rows(log_table.append(spark.range(1))) == [(0,)]
    assert (
        to_sorted_rows(log_table.append(spark.range(5, 6), 4))
        == to_sorted_rows(log_table.append(spark.range(8, 9), 4))
        == [(5,)]
    )
    assert to_sorted_rows(log_table.read()) == [(0,), (5,)]
    assert is_small(log_table.read())


def test_append_fails_atomically_on_null_in_required_column(spark, warehouse):
    log_table = AppendOnlyTable(warehouse, "log", "id bigint NOT NULL")
    with pytest.raises(PySparkException, match="required column id"):
        log_table.append(small_frame(spark, [(1,), (None,)], "id bigint"))
    assert (
        AppendOnlyTable(reopen_with_fresh_catalog(warehouse), "log", "id bigint")
        .read()
        .isEmpty()
    )


def test_table_discovery_matches_patterns_case_insensitively(spark, warehouse):
    for name in ("events_01", "eventsx02", "events_01_backup", "other"):
        warehouse.publish_view(name, "SELECT 1 AS id")
    spark.range(1).createOrReplaceTempView("events_temporary")
    expected = [f"{warehouse.database}.{name}" for name in ("events_01", "eventsx02")]
    assert (
        list(
            find_tables(
                spark,
                f"%{warehouse.database[3:].upper()}",
                "EVENTS_%",
                exclude="%BACKUP",
            )
        )
        == expected
    )
    assert (
        list(find_tables_by_prefix(spark, warehouse.database, "eventsx"))
        == expected[1:]
    )


def test_only_intermediate_results_are_discarded(spark):
    published_df = Warehouse.scratch(spark).replace("numbers", spark.range(1))
    materialized_dir = _get_table_dir(materialize(spark.range(1)))
    with materialized(spark.range(1)) as df:
        scoped_dir = _get_table_dir(df)
    assert materialized_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert materialized_dir.exists() and not scoped_dir.exists()
    discard_materialized(spark)
    assert not materialized_dir.exists()
    assert to_sorted_rows(published_df) == [(0,)]


@pytest.mark.usefixtures("large_data")
def test_bucketed_result_is_not_shuffled_in_join_and_leaves_no_catalog_entry(spark):
    tables_before = spark.catalog.listTables()
    joined_df = materialize_bucketed(spark.range(100), "id").join(
        spark.range(5).selectExpr("2 * id AS id"), "id"
    )
    assert get_query_plan(joined_df).count("Exchange") == 1
    assert (
        to_sorted_rows(joined_df) == [(0,), (2,), (4,), (6,), (8,)]
        and spark.catalog.listTables() == tables_before
    )


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": ""}), pytest.raises(
            RuntimeError, match="all executors share"
        ):
            get_shared_folder(spark)
