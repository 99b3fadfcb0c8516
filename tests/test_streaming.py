"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

import os
import time
from pathlib import Path

import pytest

from macropanel.plans import ingest, models, streams, streams_sql
from macropanel.project import Project
from macropanel.runtime import small_frame
from macropanel.sources import folders
from macropanel.sources.schemas import SCHEMAS
from macropanel.sources.streamed import STREAMED_VIEW
from macropanel.streaming import latest_values, monitor, pages
from macropanel.streaming.runner import read_stream
from tests.support.awkward import make_edge_case_rows
from tests.support.rows import (
    LOAD_TIMES,
    body,
    entry,
    make_fetch_row,
    make_observation_row,
    run,
)
from tests.support.stops import reopen_with_fresh_catalog, stopped_while_writing
from tests.support.tables import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    write_file,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "source", "target", "last_write"),
    [
        (
            streams.stream_ingest_indicators,
            "indicator_pages",
            "raw_indicators",
            f"{STREAMED_VIEW}_receipts",
        ),
        (
            streams.stream_latest_values,
            "raw_indicators",
            latest_values.TABLE,
            f"{latest_values.TABLE}_changes",
        ),
        (streams.stream_load_monitor, "raw_indicators", monitor.TABLE, monitor.TABLE),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, warehouse, tmp_path, job, source, target, last_write
):
    rows = make_edge_case_rows(seed=3)
    sql = getattr(streams_sql, job.__name__.upper())
    data_dir = write_tables(
        tmp_path / "data", **{**rows, "raw_indicators": [], source: rows[source][::2]}
    )
    initial_rows = to_sorted_rows(job(spark, Project(spark, data_dir, warehouse)))
    assert_same_rows(initial_rows, run_sql(sql, data_dir))

    write_file(
        Path(data_dir, f"{source}.parquet", "late.parquet"), source, rows[source][1::2]
    )
    with stopped_while_writing(last_write):
        job(spark, Project(spark, data_dir, warehouse))
    assert_same_rows(warehouse.read(target), initial_rows)

    assert_same_rows(
        job(spark, Project(spark, data_dir, reopen_with_fresh_catalog(warehouse))),
        run_sql(sql, data_dir),
    )


@pytest.mark.parametrize(
    "job", [streams.stream_latest_values, streams.stream_load_monitor]
)
def test_session_sees_new_batches_after_reading_streamed_table(
    spark, warehouse, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(latest_values, "FOLD_AT_SHARE", 100)
    data_dir = write_tables(tmp_path / "data")
    sql = getattr(streams_sql, job.__name__.upper())
    for year in (2020, 2021, 2022):
        new_rows = [make_observation_row("AAA", year, "inflation", 1.0)]
        write_file(
            Path(data_dir, "raw_indicators.parquet", f"{year}.parquet"),
            "raw_indicators",
            new_rows,
        )
        assert_same_rows(
            job(spark, Project(spark, data_dir, warehouse)), run_sql(sql, data_dir)
        )


def test_keeps_earliest_successful_page_fetch_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        ingest_runs=[run("new")],
        country_pages=[make_fetch_row(1, "new", [{"id": "AAA"}])],
    )
    for fetch_id, status in [(5, 200), (9, 200), (1, 500), (3, 200), (4, 200)]:
        fetch_row = make_fetch_row(
            fetch_id,
            "new",
            [entry("AAA", 2024, "inflation", fetch_id)] * 2,
            status=status,
        )
        write_file(
            Path(data_dir, "indicator_pages.parquet", f"{fetch_id}.parquet"),
            "indicator_pages",
            [fetch_row],
        )
    project = Project(spark, data_dir, warehouse)
    pages.PageIngest(project).start(
        read_stream(project, "indicator_pages", files_per_batch=1)
    ).awaitTermination()
    assert_same_rows(
        warehouse.read("raw_indicators"),
        [make_observation_row("AAA", 2024, "inflation", 3.0, "new")] * 2,
    )


def test_stream_ingests_runs_created_after_startup(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    page_ingest = pages.PageIngest(Project(spark, data_dir, warehouse))
    for batch_id, (run_id, country) in enumerate([("mid", "AAA"), ("new", "BBB")]):
        row_by_table = {
            "ingest_runs": run(run_id),
            "country_pages": make_fetch_row(batch_id, run_id, [{"id": country}]),
        }
        for table_name, row in row_by_table.items():
            write_file(
                Path(data_dir, f"{table_name}.parquet", f"{run_id}.parquet"),
                table_name,
                [row],
            )
        fetch_row = make_fetch_row(
            batch_id,
            run_id,
            [entry(code, 2024, "inflation", 1.0) for code in ("AAA", "BBB")],
        )
        page_ingest.add_batch(
            small_frame(spark, [fetch_row], SCHEMAS["indicator_pages"]), batch_id
        )
    stored_df = warehouse.read("raw_indicators").select("run_id", "country_iso3")
    assert to_sorted_rows(stored_df) == [("mid", "AAA"), ("new", "BBB")]


@pytest.mark.parametrize(
    "fold_at_share", [0, 100], ids=["always folding", "never folding"]
)
def test_late_and_replayed_rows_do_not_overwrite_newer_value(
    spark, warehouse, monkeypatch, fold_at_share
):
    monkeypatch.setattr(latest_values, "FOLD_AT_SHARE", fold_at_share)
    table = latest_values.LatestValuesTable(warehouse)
    for batch_id, (value, run_id) in enumerate(
        [(2.0, "mid"), (None, "new"), (9.0, "old")]
    ):
        batch_df = small_frame(
            spark,
            [make_observation_row("AAA", 2024, "inflation", value, run_id)],
            SCHEMAS["raw_indicators"],
        )
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
    stored_df = warehouse.read(table.name).select(
        "value", "first_load_ts", "last_load_ts", "deliveries"
    )
    assert to_sorted_rows(stored_df) == [
        (None, LOAD_TIMES["old"], LOAD_TIMES["new"], 3)
    ]


STREAMS = [
    (streams.stream_ingest_indicators, "indicator_pages"),
    (streams.stream_latest_values, "raw_indicators"),
    (streams.stream_load_monitor, "raw_indicators"),
]


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_stream_ingests_backfill_file_with_year_old_mtime(
    spark, warehouse, tmp_path, job, source
):
    rows = make_edge_case_rows(seed=4)
    data_dir = write_tables(
        tmp_path / "data", **{**rows, "raw_indicators": [], source: rows[source][::2]}
    )
    job(spark, Project(spark, data_dir, warehouse))
    backfill_path = Path(data_dir, f"{source}.parquet", "backfill.parquet")
    write_file(backfill_path, source, rows[source][1::2])
    os.utime(backfill_path, (time.time() - 365 * 86_400,) * 2)
    sql = getattr(streams_sql, job.__name__.upper())
    assert_same_rows(
        job(spark, Project(spark, data_dir, warehouse)), run_sql(sql, data_dir)
    )


def test_stream_ingests_json_files_and_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing to stream"):
        streams.stream_ingest_indicators(spark, str(tmp_path))
    write_file(tmp_path / "ingest_runs.parquet", "ingest_runs", [run("new")])
    entries_by_source = {
        "country_pages": [{"id": "AAA"}],
        "indicator_pages": [entry("AAA", 2024, "inflation", 2.5)],
    }
    for source, entries in entries_by_source.items():
        (tmp_path / source / "new" / "1").mkdir(parents=True)
        (tmp_path / source / "new" / "1" / "1-1.json").write_text(body(entries))
    ingested_df = streams.stream_ingest_indicators(spark, str(tmp_path))
    assert_same_rows(
        ingested_df, [make_observation_row("AAA", 2024, "inflation", 2.5, "new")]
    )


def test_streamed_rows_reach_staging_and_each_run_is_ingested_once(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        ingest_runs=[run("mid"), run("new")],
        country_pages=[
            make_fetch_row(1, "mid", [{"id": "AAA"}]),
            make_fetch_row(2, "new", [{"id": "AAA"}]),
        ],
        indicator_pages=[
            make_fetch_row(1, "mid", [entry("AAA", 2024, "inflation", 1.0)])
        ],
    )
    ingest.ingest_run(spark, Project(spark, data_dir, warehouse))
    for page_no, year in enumerate([2023, 2024], 1):
        fetch_rows = [
            make_fetch_row(
                1 + page_no, "new", [entry("AAA", year, "inflation", 2.0)], page_no
            )
        ]
        write_file(
            Path(data_dir, "indicator_pages.parquet", f"{year}.parquet"),
            "indicator_pages",
            fetch_rows,
        )
        streams.stream_ingest_indicators(spark, Project(spark, data_dir, warehouse))
        if page_no == 1:
            models.country_year_wide(spark, Project(spark, data_dir, warehouse))

    restarted_project = Project(spark, data_dir, reopen_with_fresh_catalog(warehouse))
    row_counts_df = ingest.ingest_run(spark, restarted_project).filter(
        "table_name = 'raw_indicators'"
    )
    assert to_sorted_rows(row_counts_df.select("run_id", "row_count")) == [
        ("mid", 1),
        ("new", 2),
    ]
    assert to_sorted_rows(
        models.staged_indicators(spark, restarted_project).select("year", "value")
    ) == [(2023, 2.0), (2024, 2.0)]
    assert (
        models.risk_scores(spark, restarted_project).count() == 2
    ), "The panel of the half-streamed load was reused."


@pytest.mark.parametrize(("job", "source"), STREAMS)
def test_directory_listings_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch, job, source
):
    listing_calls = []
    original_matching = folders.matching
    monkeypatch.setattr(
        folders,
        "matching",
        lambda *args: listing_calls[-1].append(args) or original_matching(*args),
    )
    monkeypatch.setattr(
        streams, "read_stream", lambda *args: read_stream(*args, files_per_batch=1)
    )
    for num_batches in (0, 3):
        data_dir = write_tables(tmp_path / str(num_batches))
        for batch_id in range(num_batches):
            write_file(
                Path(data_dir, f"{source}.parquet", f"{batch_id}.parquet"),
                source,
                make_edge_case_rows(batch_id)[source][:3],
            )
        listing_calls.append([])
        job(spark, data_dir)
    assert len(listing_calls[0]) == len(listing_calls[1])


def test_batch_does_not_read_receipts_from_other_runs(spark, warehouse, tmp_path):
    country_pages = [
        make_fetch_row(1, "mid", [{"id": "AAA"}]),
        make_fetch_row(2, "new", [{"id": "AAA"}]),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ingest_runs=[run("mid"), run("new")],
        country_pages=country_pages,
    )
    page_ingest = pages.PageIngest(Project(spark, data_dir, warehouse))
    for batch_id, (fetch_id, run_id) in enumerate([(1, "mid"), (3, "new"), (2, "new")]):
        fetch_row = make_fetch_row(
            fetch_id, run_id, [entry("AAA", 2024, "inflation", fetch_id)]
        )
        page_ingest.add_batch(
            small_frame(spark, [fetch_row], SCHEMAS["indicator_pages"]), batch_id
        )
        # Corrupt the first run's receipt files so that any later read of them fails.
        for receipt_path in tmp_path.glob(
            f"warehouse/{STREAMED_VIEW}_receipts/appends/0000000000-*/*.parquet"
        ):
            receipt_path.write_bytes(b"unreadable")
    assert to_sorted_rows(
        warehouse.read("raw_indicators").select("run_id", "value")
    ) == [("mid", 1.0), ("new", 2.0)]
