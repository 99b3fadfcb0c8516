"""Tests that data per task stays bounded as history grows. All countries, runs and values are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macropanel.operators import deduplicate, joins, revisions
from macropanel.plans import JOBS, checks_sql, history_sql, reshaping_sql
from macropanel.project import read_table
from macropanel.quality import SequentialValues
from macropanel.runtime import (
    input_bytes,
    materialize,
    overridden,
    shuffle_partitions,
    small_frame,
    small_tasks,
    tasks,
)
from tests.support.rows import LOAD_TIMES, run
from tests.support.tables import (
    assert_same_rows,
    assert_same_table,
    get_query_plan,
    run_sql,
    write_file,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NUM_TASKS = 24


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write two loads with a hot country key, an orphan country and mismatched country names.

    Every series has one missing year and one duplicate year.
    """
    run_ids = ["old", "new"]
    observations = [
        (
            f"C{n}",
            year,
            f"I{code}",
            (n + 1) / (code + 7) + offset,
            None,
            f"Land {n % 40}",
            LOAD_TIMES[run_id],
            run_id,
        )
        for run_id in run_ids
        for n in range(50)
        for code in range(20 if n else 500)
        for offset, year in enumerate([2020, 2021, 2021, 2023])
    ]
    countries = [
        (f"C{n}", None, f"Land {n}", *[None] * 6, LOAD_TIMES[run_id], run_id)
        for run_id in run_ids
        for n in range(49)
    ]
    tables = {
        "raw_indicators": observations,
        "raw_countries": countries,
        "ingest_runs": list(map(run, run_ids)),
    }
    return write_tables(tmp_path_factory.mktemp("history"), **tables)


def test_name_check_uses_shuffled_hash_join(spark, history_dir):
    with overridden(spark, NO_BROADCASTS):
        mismatched_df = JOBS["check_names_agree"](spark, history_dir)
        plan = get_query_plan(mismatched_df)
        assert mismatched_df.count() == 2 * 9 * 20 * 4
    assert (
        re.search(r"ShuffledHashJoin .*BuildRight", plan)
        and "SortMergeJoin" not in plan
    )


def test_large_lookup_increases_shuffle_partitions(spark, history_dir, monkeypatch):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 50)
    broadcast_join_df = JOBS["check_names_agree"](spark, history_dir)
    with overridden(spark, NO_BROADCASTS):
        shuffle_join_df = JOBS["check_names_agree"](spark, history_dir)
        fact_partitions, lookup_partitions = map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*_salt#\d+, (\d+)\)",
                get_query_plan(shuffle_join_df),
            ),
        )
        assert_same_rows(shuffle_join_df, broadcast_join_df)
    assert fact_partitions == lookup_partitions > shuffle_partitions(spark)


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize(
    ("lookup_rows", "method"), [(10, "ShuffledHashJoin"), (100, "SortMergeJoin")]
)
def test_hash_join_requires_lookup_much_smaller_than_fact_table(
    spark, lookup_rows, method
):
    assert method in get_query_plan(
        joins.join_skewed(spark.range(100), spark.range(lookup_rows), ["id"])
    )


def test_label_join_avoids_sort_and_prunes_excluded_columns(spark, history_dir):
    with overridden(spark, NO_BROADCASTS):
        labelled_df = JOBS["select_all_except"](spark, history_dir)
        plan = get_query_plan(labelled_df)
        assert (
            labelled_df.filter("dim_country_name_label = 'Land 0'").count()
            == 2 * 500 * 4
        )
    assert (
        "ShuffledHashJoin" in plan
        and "Sort" not in plan
        and "indicator_name" not in plan
    )


@pytest.fixture
def tasks_of(spark, history_dir, monkeypatch):
    """Provide a function that runs a job and returns its minimum scan or shuffle partition count.

    Task size limits are lowered so that the history spans `NUM_TASKS` tasks.
    """

    def measure_min_task_count(job_name: str) -> int:
        expected_df = materialize(JOBS[job_name](spark, history_dir))
        original_conf = spark.conf.getAll
        bytes_per_task = (
            input_bytes(read_table(spark, history_dir, "raw_indicators")) // NUM_TASKS
        )
        monkeypatch.setattr(tasks, "SCANNED_BYTES_PER_TASK", bytes_per_task)
        monkeypatch.setattr(tasks, "INPUT_BYTES_PER_PARTITION", bytes_per_task)
        partition_counts = []
        original_write = DataFrameWriter.parquet

        def count_partitions_and_write(writer, path):
            if shuffle_partition_counts := re.findall(
                r"Exchange hashpartitioning\(.*indicator_code.*, (\d+)\)",
                get_query_plan(writer._df),
            ):
                scan_df = read_table(spark, history_dir, "raw_indicators")
                partition_counts.extend(
                    [
                        scan_df.rdd.getNumPartitions(),
                        *map(int, shuffle_partition_counts),
                    ]
                )
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", count_partitions_and_write)
        assert_same_rows(materialize(JOBS[job_name](spark, history_dir)), expected_df)
        assert spark.conf.getAll == original_conf
        return min(partition_counts)

    return measure_min_task_count


def test_load_reconciliation_task_count_scales_with_input(tasks_of):
    assert tasks_of("load_reconciliation") >= NUM_TASKS


def test_overlapping_small_tasks_contexts_restore_conf_after_last_exit(spark):
    original_conf = spark.conf.getAll
    first_ctx, second_ctx = (
        small_tasks(spark, count * tasks.INPUT_BYTES_PER_PARTITION)
        for count in (100, 200)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert (
            shuffle_partitions(spark),
            int(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
        ) == (200, tasks.SCANNED_BYTES_PER_TASK)
    assert spark.conf.getAll == original_conf


def test_small_tasks_preserves_finer_session_partitioning(spark):
    num_partitions = shuffle_partitions(spark)
    with overridden(spark, {MAX_PARTITION_BYTES_KEY: "1m"}), small_tasks(spark, 1):
        assert (shuffle_partitions(spark), spark.conf.get(MAX_PARTITION_BYTES_KEY)) == (
            num_partitions,
            "1m",
        )


def test_sequential_years_check_task_count_scales_with_input(tasks_of):
    assert tasks_of("check_sequential_years") >= NUM_TASKS


def test_duplicate_key_check_task_count_scales_with_input(tasks_of):
    assert tasks_of("check_suite") >= NUM_TASKS


def test_upsert_task_count_scales_with_backlog(tasks_of):
    assert tasks_of("stream_latest_values") >= NUM_TASKS


def test_deduplicate_task_count_scales_with_input(tasks_of):
    assert tasks_of("deduplicate_observations") >= NUM_TASKS


def test_snapshot_revisions_task_count_scales_with_input(tasks_of):
    assert tasks_of("snapshot_revisions") >= NUM_TASKS


@pytest.fixture(scope="module")
def loads_dir(tmp_path_factory) -> str:
    """Write three loads, one per file, with a hot key, duplicates, null values and names, and added and removed keys."""
    data_dir = tmp_path_factory.mktemp("loads")
    for load_index, (run_id, load_ts) in enumerate(LOAD_TIMES.items()):
        rows = [
            (
                f"C{n}",
                year,
                f"I{code}",
                [None, 1.5, n * load_index][(n + year) % 3],
                None,
                [None, "", "Land"][code % 3],
            )
            for n in range(load_index, 40 + load_index)
            for code in range(5)
            for year in range(2020, 2024 + load_index % 2)
        ]
        renamed_rows = [(*row[:4], "Figure", "LAND") for row in rows[::50]]
        hot_key_rows = [
            ("C5", 2021, "I0", n % 97 + load_index, f"Figure {n % 3}", None)
            for n in range(len(rows) // 3)
        ]
        load_rows = [
            (*row, load_ts, run_id)
            for row in rows + rows[::40] + renamed_rows + hot_key_rows
        ]
        write_file(
            data_dir / "raw_indicators.parquet" / f"{run_id}.parquet",
            "raw_indicators",
            load_rows,
        )
    return write_tables(data_dir)


@pytest.fixture
def outgrow_tasks(monkeypatch):
    """Provide a function that lowers task size limits so that a DataFrame spans `NUM_TASKS` tasks.

    The function returns a list that captures the query plans of subsequent Parquet writes.
    """

    def lower_task_size_limits(df) -> list[str]:
        for limit_name in ("SCANNED_BYTES_PER_TASK", "INPUT_BYTES_PER_PARTITION"):
            monkeypatch.setattr(tasks, limit_name, input_bytes(df) // NUM_TASKS)
        plans = []
        original_write = DataFrameWriter.parquet

        def record_plan_and_write(writer, path):
            plans.append(get_query_plan(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return plans

    return lower_task_size_limits


def test_snapshot_revisions_explodes_load_pairs_after_shuffle(
    spark, loads_dir, outgrow_tasks
):
    plans = outgrow_tasks(read_table(spark, loads_dir, "raw_indicators"))
    revisions_df = JOBS["snapshot_revisions"](spark, loads_dir)
    assert_same_table(
        revisions_df.toArrow(), run_sql(history_sql.SNAPSHOT_REVISIONS, loads_dir)
    )
    (plan,) = plans
    assert "Generate inline" in plan.partition("Exchange")[0]


@pytest.mark.usefixtures("either_size")
def test_revisions_on_large_table_keeps_null_keys_and_skips_null_loads(
    spark, outgrow_tasks
):
    rows = [
        (None, 1, 1.0),
        (None, 2, None),
        ("", 1, None),
        ("a", 2, None),
        ("b", None, 3.0),
        ("c", 1, 4.0),
    ]
    rows += [("c", 2, 4.0), ("c", 2, None), *((None, 1, n / 1000) for n in range(1000))]
    df = materialize(
        small_frame(spark, rows + rows, "key string, load int, value double")
    )
    outgrow_tasks(df)
    expected = [
        (2, 1, None, "revised", 1.0, None),
        (2, 1, "", "removed", None, None),
        (2, 1, "a", "added", None, None),
    ]
    assert_same_rows(revisions(df, ["key"], "value", "load"), expected)
    assert_same_rows(revisions(df.filter("load = 1"), ["key"], "value", "load"), [])
    assert_same_rows(revisions(df.filter("load = 3"), ["key"], "value", "load"), [])


def test_repartition_skewed_reduces_hot_key_rows_before_shuffle(spark, outgrow_tasks):
    df = materialize(spark.range(20_000).selectExpr("if(id % 4 = 0, NULL, id) AS key"))
    outgrow_tasks(df)
    repartitioned_df = joins.repartition_skewed(
        df, ["key"], lambda hot_key_df: hot_key_df.distinct()
    )
    partition_sizes = Counter(
        row.task
        for row in repartitioned_df.selectExpr("spark_partition_id() AS task").collect()
    )
    assert (
        partition_sizes.total() == 15_001
        and max(partition_sizes.values()) < 2 * 15_000 / NUM_TASKS
    )


def test_deduplicate_partitions_by_series_when_loads_are_in_separate_files(
    spark, loads_dir, outgrow_tasks
):
    plans = outgrow_tasks(read_table(spark, loads_dir, "raw_indicators"))
    latest_df = JOBS["deduplicate_observations"](spark, loads_dir)
    assert_same_table(
        latest_df.toArrow(), run_sql(reshaping_sql.DEDUPLICATE_OBSERVATIONS, loads_dir)
    )
    (plan,) = plans
    assert re.match(
        r" hashpartitioning\(country_iso3#\d+, indicator_code#\d+, \d+\)",
        plan.partition("Exchange")[2],
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan.partition("Union")[2]
    )


def test_compacted_loads_are_partially_deduplicated_before_shuffle(
    spark, loads_dir, outgrow_tasks
):
    compacted_df = materialize(
        read_table(spark, loads_dir, "raw_indicators").coalesce(1)
    )
    plans = outgrow_tasks(compacted_df)
    series_keys = ["country_iso3", "indicator_code"]
    deduplicate(compacted_df, [*series_keys, "year"], ["load_ts"], together=series_keys)
    (plan,) = plans
    assert re.match(r" .*\n.*WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_deduplicate_with_colocated_groups_keeps_null_keys_and_drops_duplicates(
    spark, outgrow_tasks
):
    latest_rows = [
        (site, year, 2, None) for site in (None, "", "a", "A") for year in (None, 1, 2)
    ]
    duplicate_rows = [
        (None, None, 1, "old"),
        ("", 1, None, "undated"),
        *latest_rows[:3],
    ]
    df = materialize(
        small_frame(
            spark,
            duplicate_rows + latest_rows,
            "site string, year int, version int, note string",
        )
    )
    outgrow_tasks(df)
    for input_df, expected in ((df, latest_rows), (df.filter("version > 2"), [])):
        latest_df = deduplicate(
            input_df,
            ["site", "year"],
            [F.desc_nulls_last("version")],
            together=["site"],
        )
        assert_same_rows(latest_df, expected)


@pytest.mark.parametrize("folder", ["history_dir", "loads_dir", "awkward_dir"])
def test_sequential_years_check_explodes_years_after_last_shuffle(
    spark, request, folder, outgrow_tasks
):
    data_dir = request.getfixturevalue(folder)
    plans = outgrow_tasks(read_table(spark, data_dir, "raw_indicators"))
    findings_df = JOBS["check_sequential_years"](spark, data_dir)
    assert_same_table(
        findings_df.toArrow(), run_sql(checks_sql.CHECK_SEQUENTIAL_YEARS, data_dir)
    )
    (plan,) = plans
    assert (
        "Generate posexplode" in plan.partition("Exchange")[0]
        and plan.count("FileScan") == 1
    )


@pytest.mark.parametrize(
    ("kind", "bits"), [("tinyint", 8), ("int", 32), ("bigint", 64), ("double", 32)]
)
def test_sequential_values_on_large_table_handles_block_boundaries_nulls_and_extremes(
    spark, outgrow_tasks, kind, bits
):
    low = -(2 ** (bits - 1))
    high = 2 ** (bits - 1) - 1
    levels_by_site = {
        "whole": range(-40, 40),
        None: [None, -17, -15, 15, 16, 16, 16, 48],
        "": [low, low + 1, high, high],
    }
    rows = [
        ("unknown", None),
        *((site, level) for site in levels_by_site for level in levels_by_site[site]),
    ]
    df = materialize(small_frame(spark, rows, f"site string, `sea.level` {kind}"))
    outgrow_tasks(df)
    rule = SequentialValues("sea.level", group_by=["site"], few_values=True)
    findings_df = rule.findings(df)
    gaps = [(None, -15, -17), (None, 15, -15), (None, 48, 16), ("", high, low + 1)]
    duplicates = [(None, 16, 16), (None, 16, 16), ("", high, high)]
    assert_same_rows(
        [
            (site, int(level), int(prev_level))
            for site, level, prev_level in findings_df.collect()
        ],
        gaps + duplicates,
    )
    assert findings_df.dtypes == [*df.dtypes, ("previous_sealevel", kind)]
    assert_same_rows(rule.findings(df.filter("site = 'absent'")), [])
