"""Incremental loads from the versioned portfolio table into the silver and gold tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import require_columns
from millrace.functions.predicates import all_not_null
from millrace.functions.times import interval_literal
from millrace.operators.changes import (
    DELTA_COLUMN,
    get_net_inserts,
    filter_incremental_rows,
)
from millrace.operators.dedup import latest_per_key
from millrace.plans.changes.balances import (
    RowBalances,
    read_snapshot_as_deltas,
    open_incremental_history,
)
from millrace.plans.changes.source import (
    AUDIT_COLUMNS,
    ROW_ORDER,
    read_portfolio_history,
)
from millrace.plans.incremental import Consumer, Counts, recompute_groups
from millrace.plans.portfolio.current import KEY
from millrace.run import JobReport
from millrace.sinks.rejects import quarantine_invalid_rows
from millrace.sources.versioned import VersionedSource
from millrace.storage.scratch import (
    materialize,
    materialize_temporarily,
    temporary_folder,
)
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse

OFFER_GROUP_KEY = ("material_code", "vendor_id", "currency")


def merge_effective_changes(
    source: VersionedSource,
    consumer: Consumer,
    errors: Table,
    balances: RowBalances | None = None,
    ignored_columns: Sequence[str] = AUDIT_COLUMNS,
) -> JobReport:
    """Upsert rows that are new or changed outside ``ignored_columns``. Deletes are not applied.

    With ``balances`` or a balanced source, only the commits since the previous run are read.
    """
    with temporary_folder(errors.spark) as temp_dir:

        def read_changed_rows(start_id: int | None, end_id: int | None) -> DataFrame:
            if start_id is None:
                return read_snapshot_as_deltas(source, end_id, balances)
            with open_incremental_history(
                source, start_id, end_id, balances
            ) as history:
                return get_net_inserts(
                    materialize(history.deltas(start_id, end_id), temp_dir),
                    ignored_columns,
                )

        return _run_incremental_merge(source, consumer, errors, read_changed_rows)


def merge_recent_rows(
    source: VersionedSource,
    consumer: Consumer,
    errors: Table,
    date_column: str,
    lookback: str,
) -> JobReport:
    """Upsert rows dated since the last processed commit, minus a lookback for late-arriving data.

    An empty target gets a full load.
    """
    require_columns(source.changelog, [date_column], "reading by date")
    interval_literal(lookback)

    def read_recent_rows(start_id: int | None, end_id: int | None) -> DataFrame:
        snapshot_df = source.deltas(None, end_id)
        return filter_incremental_rows(
            snapshot_df, date_column, source.committed_at(start_id), lookback
        )

    return _run_incremental_merge(source, consumer, errors, read_recent_rows)


def _run_incremental_merge(
    source: VersionedSource,
    consumer: Consumer,
    errors: Table,
    read_batch: Callable[[int | None, int | None], DataFrame],
) -> JobReport:
    latest_id = source.latest()

    def load(
        inserts_df: DataFrame,
        snapshot_id: int | None,
        write: Callable[[DataFrame], int],
    ) -> Counts:
        with materialize_temporarily(
            inserts_df.withColumnRenamed(DELTA_COLUMN, "copies")
        ) as batch_df:
            valid_df, rejected_count = quarantine_invalid_rows(
                batch_df,
                all_not_null(KEY),
                errors,
                "null in the key",
                batch=snapshot_id,
            )
            merged_count = write(
                latest_per_key(valid_df.drop("copies"), KEY, ROW_ORDER)
            )
        return {"rows_merged": merged_count, "rows_rejected": rejected_count}

    return consumer.advance(
        latest_id,
        lambda: load(read_batch(None, latest_id), latest_id, consumer.target.overwrite),
        lambda start_id, end_id: load(
            read_batch(start_id, end_id), end_id, consumer.target.merge
        ),
        source.has_version,
    )


def refresh_summary_from_history(
    source: VersionedSource,
    consumer: Consumer,
    summarize: Callable[[DataFrame], DataFrame],
    balances: RowBalances | None = None,
    mark_refreshed: str | None = None,
) -> JobReport:
    """Refresh the target to match a summary of the latest snapshot, recomputing only changed keys.

    ``summarize`` receives distinct rows with their count in ``copies``. ``mark_refreshed`` names an
    optional column that flags rows recomputed after the initial load. With ``balances``, only the
    commits since the previous run are read.
    """
    latest_id = source.latest()

    def build_summary(snapshot_df: DataFrame, refreshed: bool) -> DataFrame:
        summary_df = summarize(snapshot_df.withColumnRenamed(DELTA_COLUMN, "copies"))
        return (
            summary_df.withColumn(mark_refreshed, F.lit(refreshed))
            if mark_refreshed
            else summary_df
        )

    def load_full() -> Counts:
        summary_df = build_summary(
            read_snapshot_as_deltas(source, latest_id, balances), refreshed=False
        )
        return {"rows_loaded": consumer.target.overwrite(summary_df)}

    def load_incremental(start_id: int | None, end_id: int | None) -> Counts | None:
        with open_incremental_history(source, start_id, end_id, balances) as history:
            return recompute_groups(
                consumer.target,
                history.deltas(start_id, end_id),
                lambda keys_df: build_summary(
                    history.within(keys_df).deltas(None, end_id), refreshed=True
                ),
            )

    return consumer.advance(
        latest_id,
        load_full,
        load_incremental,
        source.has_version,
        reload_if_empty=False,
    )


def aggregate_offers(rows: DataFrame) -> DataFrame:
    """Aggregate row counts, customer counts and price range by material, vendor and currency."""
    return rows.groupBy(*OFFER_GROUP_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("is_eligible"), F.col("copies")).otherwise(0)).alias(
            "eligible_rows"
        ),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Return the latest row per key, dropping rows with a null in any key column."""
    return latest_per_key(rows.filter(all_not_null(KEY)).drop("copies"), KEY, ROW_ORDER)


def _create_silver_consumer(
    spark: SparkSession, source: VersionedSource
) -> tuple[Consumer, Table, RowBalances]:
    warehouse = Warehouse.scratch(spark)
    table_name = "portfolio_silver"
    errors = warehouse.table("portfolio_errors")
    return (
        Consumer.named(warehouse, table_name, KEY),
        errors,
        RowBalances.of(warehouse, table_name, source),
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot tagged silver, merge later effective changes, then rerun as a no-op."""
    source = read_portfolio_history(spark, data_dir)
    consumer, errors, balances = _create_silver_consumer(spark, source)
    for source_as_of in (source.as_it_stood(source.tagged("silver")), source, source):
        merge_effective_changes(source_as_of, consumer, errors, balances)
    return consumer.target.read()


def silver_incremental_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot tagged silver, then merge by date with a one-day lookback."""
    source = read_portfolio_history(spark, data_dir)
    consumer, errors, _ = _create_silver_consumer(spark, source)
    for source_as_of in (source.as_it_stood(source.tagged("silver")), source):
        merge_recent_rows(
            source_as_of, consumer, errors, "last_updated", lookback="1 day"
        )
    return consumer.target.read()


def silver_mirror_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync from the silver tag onward, including deletes, so the result matches a full reload."""
    source = read_portfolio_history(spark, data_dir)
    consumer, _, balances = _create_silver_consumer(spark, source)
    for source_as_of in (source.as_it_stood(source.tagged("silver")), source):
        refresh_summary_from_history(
            source_as_of, consumer, deduplicate_by_key, balances
        )
    return consumer.target.read()


def restart_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a consumer stuck at the archive tag, run a full reload, and return the target."""
    source = read_portfolio_history(spark, data_dir)
    consumer, errors, _ = _create_silver_consumer(spark, source)
    merge_effective_changes(
        source.as_it_stood(source.tagged("archive")), consumer, errors
    )
    consumer.restart()
    report = merge_effective_changes(source, consumer, errors)
    return consumer.target.read().withColumn("load_type", F.lit(report.load_type.value))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offer totals at the gold tag, refresh the changed groups, and return the table."""
    source = read_portfolio_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    consumer = Consumer.named(warehouse, "portfolio_gold", OFFER_GROUP_KEY)
    balances = RowBalances.of(warehouse, "portfolio_gold", source)
    for source_as_of in (source.as_it_stood(source.tagged("gold")), source):
        refresh_summary_from_history(
            source_as_of,
            consumer,
            aggregate_offers,
            balances,
            mark_refreshed="refreshed",
        )
    return consumer.target.read()
