"""Tests for folder tables, merge targets, catalog tables and table maintenance."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.frames import create_small_frame
from millrace.operators.changes import compute_deltas
from millrace.session import override_settings
from millrace.storage import scratch
from millrace.storage.catalog_table import CatalogTable
from millrace.storage.folder import Folder, RecordLog
from millrace.storage.keyed_table import BUCKET_BYTES_SETTING
from millrace.storage.schema import SchemaError
from millrace.storage.table import MissingTableError
from millrace.storage.upkeep import compact, expire_and_vacuum, vacuum_files
from millrace.storage.warehouse import Warehouse
from tests.support import row_multiset, physical_plan

DATED_SCHEMA = "v int, day date"
KEY_VALUE_SCHEMA = "k int, v int"
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


@pytest.fixture(params=["folder", "catalog"])
def dated_table(request, spark, warehouse, tmp_path):
    if request.param == "folder":
        yield warehouse.table("dated", partition_by=["day"])
    else:
        yield CatalogTable(spark, "dated", ["day"], location=str(tmp_path / "dated"))
        spark.sql("DROP TABLE IF EXISTS dated")


def with_failing_column(df):
    return df.withColumn("v", F.raise_error("made to fail").cast("int"))


def test_all_load_strategies(spark, dated_table):
    initial_rows = [(1, MONDAY), (1, MONDAY), (2, TUESDAY), (3, None)]
    assert dated_table.is_empty()
    dated_table.truncate()
    assert not dated_table.exists()

    assert (
        dated_table.overwrite_partitions(
            create_small_frame(spark, initial_rows, DATED_SCHEMA)
        )
        == 4
    )
    for replacement_rows in ([(4, TUESDAY), (5, None)], [(4, TUESDAY), (5, None)], []):
        dated_table.overwrite_partitions(
            create_small_frame(spark, replacement_rows, DATED_SCHEMA).select("day", "v")
        )
        assert row_multiset(dated_table.read()) == row_multiset(
            [*initial_rows[:2], (4, TUESDAY), (5, None)]
        )

    assert (
        dated_table.overwrite(create_small_frame(spark, initial_rows[2:], DATED_SCHEMA))
        == 2
    )
    assert (
        dated_table.append(
            create_small_frame(spark, initial_rows, DATED_SCHEMA).select("day", "v")
        )
        == 4
    )
    assert row_multiset(dated_table.read()) == row_multiset(
        initial_rows + initial_rows[2:]
    )

    dated_table.truncate()
    assert dated_table.is_empty()
    assert dated_table.read().dtypes == [("v", "int"), ("day", "date")]


@pytest.fixture
def catalog_table(request, spark, tmp_path):
    yield CatalogTable(
        spark, "merged", getattr(request, "param", []), str(tmp_path / "merged")
    )
    spark.sql("DROP TABLE IF EXISTS merged")


def test_catalog_merge_uses_merge_into_or_falls_back_to_rewrite(
    spark, warehouse, catalog_table, either_size
):
    unmatched_rows = [(-1, 1), (-1, 1), (-1, 2)]
    target = warehouse.catalog_target(catalog_table, ["k"])
    target.overwrite(
        create_small_frame(
            spark, [(1, 1), (2, 2), (None, 3), *unmatched_rows], KEY_VALUE_SCHEMA
        )
    )
    batch_df = create_small_frame(
        spark, [(2, None), (None, 4), (5, 5)], KEY_VALUE_SCHEMA
    )
    assert target.merge(batch_df) == 3
    assert row_multiset(spark.table("merged")) == row_multiset(
        [(1, 1), (2, None), (None, 4), (5, 5), *unmatched_rows]
    )
    with pytest.raises(ValueError, match="must be unique"):
        target.merge(create_small_frame(spark, [(1, 1), (1, 2)], KEY_VALUE_SCHEMA))
    # No table format is installed, so this only verifies that Spark resolves the MERGE statement.
    delta_target = warehouse.catalog_target(
        CatalogTable(spark, "merged", provider="delta"), ["k"]
    )
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        delta_target.merge(batch_df)


@pytest.mark.parametrize("catalog_table", [["day"]], indirect=True)
def test_catalog_merge_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, warehouse, catalog_table, monkeypatch
):
    schema = "k int, v int, day date"
    friday = date(2025, 6, 6)
    target = warehouse.catalog_target(catalog_table, ["k"], newest_by=["v"])
    initial_rows = [(1, 5, MONDAY), (2, 5, None), (3, 5, TUESDAY), (4, 5, friday)]
    target.merge(create_small_frame(spark, initial_rows, schema))
    friday_files = {path for path in target.read().inputFiles() if str(friday) in path}

    def fail_mid_write(table, df):
        table.empty_partition([str(TUESDAY)])
        raise InterruptedError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "overwrite_partitions", fail_mid_write)
        target.merge(
            create_small_frame(
                spark, [(1, 6, TUESDAY), (2, 6, TUESDAY), (4, 0, MONDAY)], schema
            )
        )
    warehouse.catalog_target(catalog_table, ["k"]).merge(
        create_small_frame(spark, [], schema)
    )
    assert row_multiset(spark.table("merged")) == row_multiset(
        [(1, 6, TUESDAY), (2, 6, TUESDAY), *initial_rows[2:]]
    )
    assert friday_files < set(target.read().inputFiles())


def test_reading_missing_table_raises(warehouse):
    for table in (warehouse.table("absent"), warehouse.keyed_table("absent", ["k"])):
        with pytest.raises(MissingTableError):
            table.read()


def test_table_rejects_mismatched_definition_and_reserved_column_name(spark, warehouse):
    df = create_small_frame(spark, [(1, 1)], KEY_VALUE_SCHEMA)
    warehouse.table("parted", partition_by=["k"]).append(df)
    with pytest.raises(ValueError, match="is partitioned by"):
        warehouse.table("parted").overwrite_partitions(df)
    with pytest.raises(ValueError, match="is taken"):
        warehouse.table("clashing").append(df.toDF("k", "write_id"))
    warehouse.keyed_table("keyed", ["k"], newest_by=["v"]).merge(df)
    with pytest.raises(ValueError, match="is keyed by"):
        warehouse.keyed_table("keyed", ["v"])


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("growing")
    table.append(create_small_frame(spark, [(1,)], "k int"))
    table.append(create_small_frame(spark, [(2, 3)], "v int, k int"))
    with pytest.raises(SchemaError, match="k is string instead of int"):
        table.append(create_small_frame(spark, [("x",)], "k string"))
    assert row_multiset(table.read()) == row_multiset([(1, None), (3, 2)])


def test_version_diff_after_append_reads_only_new_files(spark, warehouse):
    table = warehouse.table("log")
    table.append(create_small_frame(spark, [(1,)], "k int"))
    table.append(create_small_frame(spark, [(1, 2), (1, 2)], KEY_VALUE_SCHEMA))
    deltas_df = compute_deltas(*table.differing_rows(1, 2))
    assert row_multiset(deltas_df) == row_multiset([(1, 2, 2)])
    assert not set(deltas_df.inputFiles()) & set(table.read(1).inputFiles())


def test_version_diff_skips_scan_when_digests_match(spark, warehouse):
    table = warehouse.table("raw")
    for rows in ([(1, None), (2, 2)], [(2, 2), (1, None)], [(2, 2), (None, 1)]):
        table.overwrite(
            create_small_frame(spark, rows, KEY_VALUE_SCHEMA), with_digest=True
        )
    assert not compute_deltas(*table.differing_rows(1, 2)).inputFiles()
    assert row_multiset(compute_deltas(*table.differing_rows(2, 3))) == row_multiset(
        [(1, None, -1), (None, 1, 1)]
    )


@pytest.mark.parametrize("partition_by", [["day"], []])
def test_write_task_count_is_configurable(spark, tmp_path, partition_by):
    df = spark.range(900).select(F.col("id").alias("v"), F.lit(MONDAY).alias("day"))
    table = Warehouse(spark, str(tmp_path), {"spread": 3}).table("spread", partition_by)
    assert table.overwrite(df) == 900
    assert table.files().count() == 3


def test_failed_load_leaves_existing_rows_readable(spark, warehouse):
    table = warehouse.keyed_table("steady", ["k"])
    table.merge(create_small_frame(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    for load in (table.merge, table.overwrite):
        with pytest.raises(Exception, match="made to fail"):
            load(with_failing_column(table.read()))
        assert row_multiset(table.read()) == row_multiset([(1, 1)])


@pytest.mark.parametrize("bucket_bytes", [500, 10**9])
def test_merges_match_python_reference_and_retain_all_versions(
    spark, warehouse, bucket_bytes
):
    rng = random.Random(5)
    expected = {}
    snapshots = []
    for batch_size in (30, 3, 5, 0, 25, 4):
        table = warehouse.keyed_table("merged", ["k"])
        batch = [
            (k, rng.randrange(9), rng.random() < 0.3)
            for k in rng.sample([None, *range(40)], batch_size)
        ]
        with override_settings(spark, {BUCKET_BYTES_SETTING: bucket_bytes}):
            table.merge(
                create_small_frame(spark, batch, f"{KEY_VALUE_SCHEMA}, gone boolean"),
                removed="gone",
            )
        for key, value, is_deleted in batch:
            expected[key] = value
            if is_deleted:
                del expected[key]
        snapshots.append(row_multiset(list(expected.items())))
    assert [row_multiset(table.read(version)) for version in range(1, 7)] == snapshots
    before, after = snapshots[-2:]
    expected_deltas = [(*row, 1) for row in after - before] + [
        (*row, -1) for row in before - after
    ]
    assert row_multiset(compute_deltas(*table.differing_rows(5, 6))) == row_multiset(
        expected_deltas
    )


def test_small_merge_rewrites_one_bucket_and_read_needs_no_shuffle(spark, warehouse):
    table = warehouse.keyed_table("large", ["k"])
    table.merge(spark.range(5000).selectExpr("int(id) AS k", "0 AS v"))
    with override_settings(spark, {BUCKET_BYTES_SETTING: 2000}):
        table.merge(create_small_frame(spark, [(0, 1)], KEY_VALUE_SCHEMA))
        files_before = set(table.read().inputFiles())
        assert table.merge(create_small_frame(spark, [(1, 1)], KEY_VALUE_SCHEMA)) == 1
    assert (
        len(files_before) > 4
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert table.read().agg(F.count("*"), F.sum("v")).first() == (5000, 2)
    assert "Exchange" not in physical_plan(table.read())


def test_table_is_empty_after_deleting_all_keys(spark, warehouse):
    table = warehouse.keyed_table("drained", ["k"])
    table.merge(spark.range(5000).selectExpr("id AS k", "md5(string(id)) AS v"))
    table.merge(table.read().select("k", F.lit(True).alias("gone")), removed="gone")
    assert table.is_empty()


def test_expiry_retains_latest_and_pinned_versions(spark, warehouse):
    table = warehouse.table("versioned")
    for value in range(1, 6):
        table.overwrite(create_small_frame(spark, [(value,)], "v int"))
    report_df = expire_and_vacuum(table, keep=2, pinned=[2])
    assert set(row_multiset(report_df.select("reason", "action"))) == {
        ("expired", "reported")
    }
    assert len(table.data.glob("*")) == 5
    assert vacuum_files(table, delete=True).count() == report_df.count()
    assert len(table.data.glob("*")) == 3
    assert expire_and_vacuum(table, keep=2, pinned=[2], delete=True).isEmpty()
    assert [table.read(version).first().v for version in table.versions()] == [2, 4, 5]
    with pytest.raises(MissingTableError):
        table.read(3)
    table.expire_versions(keep=9)
    assert table.versions() == [4, 5]


@pytest.mark.parametrize("partition_by", [["day"], []])
def test_compaction_preserves_rows_and_previous_version(spark, warehouse, partition_by):
    table = warehouse.table("crowded", partition_by)
    for rows in (
        [(1, MONDAY), (2, None), (3, TUESDAY)],
        [(1, MONDAY), (2, None)],
        [(4, MONDAY)],
    ):
        table.append(create_small_frame(spark, rows, DATED_SCHEMA))
    before_df = table.read()
    assert compact(table) == (5 if partition_by else 6)
    assert row_multiset(table.read()) == row_multiset(before_df)
    assert table.files().count() == (3 if partition_by else 1)
    assert compact(table) == 0


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, warehouse):
    table = warehouse.table("hot", ["day"])
    duplicates_df = spark.range(0, 9000, numPartitions=9).select(
        F.lit(1).alias("v"), F.lit(MONDAY).alias("day")
    )
    table.overwrite_partitions(duplicates_df, arranged=True)
    compact(table, target_bytes=table.files().agg(F.sum("length")).first()[0] // 3 + 1)
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert rows_per_file == pytest.approx([3000] * 3, rel=0.1)


def test_vacuum_reports_all_orphans_but_deletes_only_own_files_past_retention(
    spark, warehouse
):
    table = warehouse.table("littered with 100% waste", ["day"])
    df = create_small_frame(spark, [(1, MONDAY)], DATED_SCHEMA)
    table.overwrite(df)
    (uncommitted_folder,), _ = table.write_uncommitted(df)
    external_folders = [
        f"day={MONDAY}/write_id=another-process",
        f"day={MONDAY}",
        "_temporary/0/task",
        "",
    ]
    for folder in external_folders:
        Path(table.data.path, folder).mkdir(parents=True, exist_ok=True)
        Path(table.data.path, folder, "part-0.parquet").write_text(
            "made up for the test"
        )

    def run_vacuum(hours_later):
        now = datetime.now(UTC) + timedelta(hours=hours_later)
        return dict(
            vacuum_files(table, delete=True, now=now)
            .select("folder", "action")
            .collect()
        )

    assert run_vacuum(hours_later=23) == dict.fromkeys(
        [uncommitted_folder, *external_folders], "spared"
    )
    assert run_vacuum(hours_later=25) == {
        uncommitted_folder: "deleted"
    } | dict.fromkeys(external_folders, "reported")
    assert run_vacuum(hours_later=25) == dict.fromkeys(external_folders, "reported")
    assert row_multiset(table.read()) == row_multiset(df)


def test_discard_does_not_delete_external_folder(spark, tmp_path):
    assert not Folder(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_temporary_folder_is_created_under_shared_folder_and_deleted_on_exit(spark):
    with scratch.temporary_folder(spark) as folder:
        assert scratch.materialize(spark.range(3), folder).count() == 3
    shared_path = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    assert folder.path.startswith(shared_path or spark.sparkContext.getCheckpointDir())
    assert not folder.exists()


def test_record_log_finds_latest_record_without_listing_and_never_overwrites(warehouse):
    writer = RecordLog(warehouse.root)
    for record_number in range(1, 20):
        writer.append({"n": record_number})
        assert RecordLog(warehouse.root).last() == {"n": record_number}
    with pytest.raises(FileExistsError):
        writer.append({}, number=19)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    before_scope_df = scratch.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch.scratch_scope(spark):
        scoped_output = Folder(
            spark, scratch.materialize(before_scope_df).inputFiles()[0]
        )
        assert scoped_output.exists()
        raise ZeroDivisionError
    after_scope_df = scratch.materialize(before_scope_df)
    assert not scoped_output.exists()
    assert (
        row_multiset(after_scope_df)
        == row_multiset(before_scope_df)
        == row_multiset([(0,), (1,), (2,)])
    )
