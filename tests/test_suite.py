"""Tests for data quality suites: thresholds, failure isolation, stored findings and TOML configuration."""

import pytest

from macropanel import quality
from macropanel.plans.checks import check_equal_rowcount
from macropanel.project import Project
from macropanel.quality import Check, ChecksFailed, Suite, declared_suite
from macropanel.quality.declared import RULES
from macropanel.runtime import small_frame
from tests.support.tables import assert_same_rows


@pytest.fixture
def table(spark):
    return small_frame(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None)], "id int, note string"
    )


def _run_suite(suite):
    return {
        outcome.name: (outcome.failures, outcome.status)
        for outcome in suite.run().outcomes
    }


def test_status_depends_on_filter_measure_severity_and_thresholds(table):
    not_null_rule = quality.NotNull("note")
    unique_rule = quality.Unique("id")
    checks = [
        Check("t", "plain", not_null_rule),
        Check("t", "filtered", not_null_rule, where="id > 2"),
        Check("t", "mild", not_null_rule, severity="warn"),
        Check("t", "tolerated", not_null_rule, error_if="> 2"),
        Check("t", "ignored", not_null_rule, warn_if="> 2", error_if="> 5"),
        Check("t", "must_find_rows", not_null_rule, where="id > 2", error_if="< 1"),
        Check("t", "summed", not_null_rule, measure="sum(id)"),
        Check("t", "keys", unique_rule),
        Check("t", "surplus", unique_rule, measure="sum(row_count - 1)"),
    ]
    assert _run_suite(Suite("s", {"t": table}, checks)) == {
        "plain": (2, "error"),
        "filtered": (0, "pass"),
        "mild": (2, "warn"),
        "tolerated": (2, "warn"),
        "ignored": (2, "pass"),
        "must_find_rows": (0, "error"),
        "summed": (3, "error"),
        "keys": (1, "error"),
        "surplus": (2, "error"),
    }


def test_evaluation_error_does_not_affect_other_checks(table):
    checks = [
        Check("t", "unknown_column", quality.NotNull("missing")),
        Check("t", "fails_midway", quality.ExpressionIsTrue("int(note) > 0")),
        Check("t", "unlike_tables", quality.Equality(table.drop("note"))),
        Check("t", "sound", quality.NotNull("id")),
    ]
    expected = {check.name: (None, "error") for check in checks} | {
        "sound": (0, "pass")
    }
    assert _run_suite(Suite("s", {"t": table}, checks)) == expected


def test_comparison_error_raises_instead_of_returning_stale_findings(
    spark, awkward_dir, monkeypatch
):
    project = Project(spark, awkward_dir)
    findings_df = check_equal_rowcount(spark, project)
    assert (
        project.report.outcomes[0].failures
        == findings_df.groupBy().sum("diff_count").first()[0]
        > 0
    )
    monkeypatch.setattr(
        quality.EqualRowCount, "findings", lambda _, df: df.select("dropped_column")
    )
    with pytest.raises(ChecksFailed, match="could not be evaluated"):
        check_equal_rowcount(spark, project)


def test_report_raises_on_errors_but_not_warnings(table):
    Suite(
        "s",
        {"t": table},
        [Check("t", "mild", quality.NotNull("note"), severity="warn")],
    ).run().raise_on_error()
    with pytest.raises(ChecksFailed, match="t.grave"):
        Suite(
            "s", {"t": table}, [Check("t", "grave", quality.NotNull("note"))]
        ).run().raise_on_error()


def test_each_run_overwrites_stored_findings(table, warehouse):
    checks = [
        Check("t", "has a note", quality.NotNull("note")),
        Check("t", "low id", quality.AcceptedRange("id", max_value=1)),
        Check("t", "unique id", quality.Unique("id")),
    ]

    def run_and_read_findings(df):
        suite = Suite("s", {"t": df}, checks, store=warehouse)
        suite.run()
        return [warehouse.read(suite.findings_view(check)) for check in checks]

    for findings_df, expected in zip(
        run_and_read_findings(table),
        [[(1, None), (2, None)], [(2, None)], [(1, 3)]],
        strict=True,
    ):
        assert_same_rows(findings_df, expected)
    assert all(
        findings_df.isEmpty()
        for findings_df in run_and_read_findings(table.filter("note = 'a'"))
    )


def test_rejects_colliding_check_names_and_unknown_severity(table):
    with pytest.raises(ValueError, match="distinct names"):
        Suite(
            "s",
            {"t": table},
            [Check("t", name, quality.NotNull("id")) for name in ("a b", "A-B")],
        )
    with pytest.raises(ValueError, match="Unknown severity"):
        Check("t", "a", quality.NotNull("id"), severity="fatal")


def test_checks_can_be_declared_in_toml(table):
    toml_config = """
    [notes]
    filled = { rule = "not_null", column = "note", where = "id = 1", severity = "warn" }

    [notes.known_id]
    rule = "relationships"
    column = "id"
    parent = "ids"
    field = "id"
    """
    suite = declared_suite(
        "s", toml_config, {"notes": table, "ids": table.filter("id = 2")}.get
    )
    assert _run_suite(suite) == {"filled": (1, "warn"), "known_id": (3, "error")}


@pytest.mark.parametrize(
    "section", ['rule = "tidy"', 'column = "id"', 'rule = "unique"\ncolumns = ["id"]']
)
def test_invalid_declaration_error_includes_check_name(table, section):
    with pytest.raises(ValueError, match="notes.odd"):
        declared_suite("s", f"[notes.odd]\n{section}", lambda _: table)


def test_every_exported_rule_is_registered():
    exported = (getattr(quality, name) for name in quality.__all__)
    rule_classes = {
        value
        for value in exported
        if isinstance(value, type) and issubclass(value, quality.Rule)
    }
    assert set(RULES.values()) == rule_classes - {quality.Rule, quality.RowRule}


def test_unreadable_table_does_not_affect_other_checks(spark, table, tmp_path):
    (tmp_path / "damaged.parquet").write_bytes(b"made up, and no Parquet file")
    tables = {
        "damaged": spark.read.schema("id int").parquet(str(tmp_path)),
        "healthy": table,
    }
    checks = [
        Check(name, name, quality.Unique("id"), severity="warn")
        for name in (*tables, "absent")
    ]
    expected = {
        "damaged": (None, "error"),
        "healthy": (1, "warn"),
        "absent": (None, "error"),
    }
    assert _run_suite(Suite("mixed", tables, checks)) == expected


def test_fractional_measure_is_rounded_up_after_applying_thresholds(table):
    ratio_check = Check(
        "t", "share", quality.NotNull("note"), measure="count(*) / 5", error_if="> 0.5"
    )
    assert _run_suite(Suite("fractions", {"t": table}, [ratio_check])) == {
        "share": (1, "warn")
    }
