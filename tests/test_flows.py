"""Tests for running jobs by name through the Python API and the CLI."""

import json

import pytest
from pyspark.sql import functions as F

from millrace.cli import FLOWS, load_settings, main
from millrace.plans.incremental import Consumer, refresh_summary_from_table
from millrace.plans.portfolio.current import KEY
from millrace.plans.runner import Environment, Job, run_jobs
from millrace.run import report
from tests.support import row_multiset, scale_dir, make_input_df


def succeeding_job(env):
    return report("any")


def failing_job(env):
    raise RuntimeError("made to fail")


@pytest.fixture
def environment(spark, warehouse):
    return Environment("test", spark.table, warehouse)


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "millrace.toml"
    path.write_text(f"""
        [default]
        data_dir = "{scale_dir("sf0.001")}"
        limits = {{ rows = 1, files = 2 }}

        [dev]
        warehouse = "{tmp_path / "warehouse"}"
        limits = {{ files = 3 }}
        """)
    return path


@pytest.mark.parametrize(
    ("jobs", "names", "complaint"),
    [
        ({"a": Job(failing_job)}, ["b"], "unknown jobs"),
        ({"a": Job(failing_job, needs=["b"])}, ["a"], "not defined"),
        (
            {"a": Job(failing_job, needs=["b"]), "b": Job(failing_job, needs=["a"])},
            ["a"],
            "cycle",
        ),
    ],
)
def test_rejects_invalid_requests_before_running_any_job(
    environment, jobs, names, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_jobs(jobs, environment, names)


def test_runs_only_selected_jobs_in_dependency_order(environment):
    jobs = {
        "c": Job(succeeding_job, ["b"]),
        "b": Job(failing_job, ["a"]),
        "a": Job(succeeding_job),
    }
    assert [result.job for result in run_jobs(jobs, environment, ["c", "a"])] == [
        "a",
        "c",
    ]


def test_failure_is_logged_and_blocks_only_downstream_jobs(environment, capsys):
    jobs = {
        "a": Job(failing_job),
        "b": Job(succeeding_job, ["a"]),
        "c": Job(succeeding_job, ["b"]),
        "d": Job(succeeding_job),
    }
    run_jobs(jobs, environment)
    summary = json.loads(capsys.readouterr().out)
    assert summary["status"] == "FAILED"
    statuses = {job["job"]: job["status"] for job in summary["jobs"]}
    assert statuses == {"a": "FAILED", "b": "BLOCKED", "c": "BLOCKED", "d": "OK"}
    assert [
        entry.step for entry in environment.warehouse.error_log().read().collect()
    ] == ["a"]


def test_environment_settings_override_defaults(settings_file):
    assert load_settings(settings_file, "dev")["limits"] == {"rows": 1, "files": 3}
    with pytest.raises(ValueError, match="no environment"):
        load_settings(settings_file, "prod")
    with pytest.raises(ValueError, match="warehouse"):
        load_settings(settings_file, "default")


def test_cli_lists_valid_choices_for_unknown_job(settings_file, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "coverage",
                "--env",
                "dev",
                "--settings",
                str(settings_file),
                "--jobs",
                "tin",
            ]
        )
    assert "choose from ['bronze', 'silver', 'gold']" in capsys.readouterr().err


@pytest.fixture
def load_types(spark, settings_file, capsys):
    """Return a helper that runs a CLI flow, checks its exit code and returns job load types."""

    def run_flow(flow, *options, exit_code=0):
        common_args = [
            "--env",
            "dev",
            "--settings",
            str(settings_file),
            "--clock",
            "2025-07-01",
        ]
        assert main([flow, *common_args, *options]) == exit_code
        return [job["load_type"] for job in json.loads(capsys.readouterr().out)["jobs"]]

    return run_flow


@pytest.mark.parametrize("flow", sorted(FLOWS.keys() - {"audit", "catalog"}))
def test_every_flow_runs_from_cli(load_types, flow):
    assert len(load_types(flow)) == len(FLOWS[flow])


def test_rerun_skips_and_restart_reloads(load_types):
    assert load_types("coverage") == ["full", "initial", "initial"]
    assert load_types("coverage") == ["full", "skipped", "skipped"]
    assert load_types("coverage", "--jobs", "gold", "--restart") == ["initial"]


def test_maintenance_preserves_rows_and_versions_needed_by_consumers(
    load_types, spark, warehouse
):
    log_table = warehouse.table("log", ["k"])
    current_table = warehouse.keyed_table("current", ["k"])
    current_table.merge(spark.range(5000).selectExpr("id AS k", "0 AS v"))
    lagging_consumer = Consumer.named(warehouse, "copy", ["k"])
    refresh_summary_from_table(current_table, lagging_consumer, lambda df: df)
    for value in range(3):
        updates_df = spark.range(1).selectExpr("id AS k", f"{value} AS v")
        log_table.append(updates_df)
        current_table.merge(updates_df)
    rows_before = {
        name: row_multiset(warehouse.read(name)) for name in ("log", "current")
    }
    load_types("upkeep")
    assert {
        name: row_multiset(warehouse.read(name)) for name in rows_before
    } == rows_before
    assert (log_table.files().count(), len(log_table.versions())) == (1, 2)
    assert current_table.has_version(1) and not current_table.has_version(2)
    assert (
        refresh_summary_from_table(
            current_table, lagging_consumer, lambda df: df
        ).load_type
        == "incremental"
    )
    unneeded_files_df = warehouse.read("unneeded_files").select("table_name", "reason")
    assert set(row_multiset(unneeded_files_df)) == {("current", "expired")}


@pytest.fixture
def catalog(spark, tmp_path, settings_file):
    """Create a catalog schema and configure flows to use its tables."""
    spark.sql(f"CREATE SCHEMA sales LOCATION '{tmp_path / 'sales'}'")
    with settings_file.open("a") as settings:
        settings.write("""
            catalog_tables = { coverage_gold = "sales.coverage" }
            catalog_merge = { source = "sales.feed", target = "sales.current" }
            """)
    yield
    spark.sql("DROP SCHEMA sales CASCADE")


def test_writes_gold_layer_to_catalog_table(load_types, spark, warehouse, catalog):
    assert load_types("coverage") == ["full", "initial", "initial"]
    grouped_by_month = warehouse.read("coverage_silver").groupBy(
        "report_year", "report_month"
    )
    assert row_multiset(spark.table("sales.coverage")) == row_multiset(
        grouped_by_month.sum("total_covered")
    )


def test_merges_deliveries_between_catalog_tables(load_types, spark, catalog):
    def append_and_merge(delivery_no):
        update = {"update_id": delivery_no, **dict.fromkeys(KEY, "x")}
        delivery_df = make_input_df(spark, "portfolio_feed", update).withColumn(
            "delivery_no", F.lit(delivery_no)
        )
        delivery_df.write.saveAsTable("sales.feed", mode="append")
        return load_types("catalog")

    load_types("catalog", exit_code=1)
    assert append_and_merge(1) + append_and_merge(2) + load_types("catalog") == [
        "initial",
        "incremental",
        "skipped",
    ]
    assert [row.update_id for row in spark.table("sales.current").collect()] == [2]


def test_audit_with_violations_fails_but_writes_report(load_types, warehouse):
    load_types("audit", exit_code=1)
    assert warehouse.read("customer_master_audit").count() == 12


def test_store_applies_each_load_once_unless_restarted(load_types):
    runs = [
        load_types("store", "--jobs", "requests", *extra_args)
        for extra_args in ([], [], ["--restart"])
    ]
    assert runs == [["initial"], ["skipped"], ["initial"]]


def test_stream_processes_each_file_once(load_types):
    runs = [load_types("streams", "--jobs", "updates") for _ in range(2)]
    assert runs == [["incremental"], ["skipped"]]
