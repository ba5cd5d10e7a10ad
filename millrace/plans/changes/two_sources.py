"""Curated join of the portfolio and customers, refreshed incrementally when either changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.times import timestamp_literal
from millrace.operators.changes import DELTA_COLUMN, compute_deltas
from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import join_lookup, null_safe_semi_join
from millrace.operators.skew import with_unit_weight
from millrace.plans.changes.balances import (
    RowBalances,
    read_snapshot_as_deltas,
    open_incremental_history,
)
from millrace.plans.changes.source import read_portfolio_history
from millrace.plans.customers.current import RECORD_ORDER
from millrace.plans.incremental import (
    Consumer,
    Counts,
    recompute_groups,
    track_unprocessed_rows,
)
from millrace.run import JobReport
from millrace.sources.versioned import VersionedSource
from millrace.storage.keyed_table import KeyedTable
from millrace.storage.warehouse import Warehouse

CUSTOMER_ATTRIBUTES = ("segment", "sales_org", "account_status")


@dataclass(frozen=True)
class CustomerPortfolio:
    """Distinct portfolio rows with their count in ``copies``, enriched with customer attributes.

    ``refreshed`` is true for rows inserted or updated after the initial load. The processing state
    of each source is stored in the warehouse alongside the table ``name``.
    """

    warehouse: Warehouse
    name: str = "customer_portfolio"

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.warehouse.read(self.name)

    def refresh(
        self, source: VersionedSource, customer_records_df: DataFrame
    ) -> JobReport:
        """Recompute the rows affected by new commits or by changed customer attributes."""
        consumer = Consumer.named(self.warehouse, self.name, source.columns)
        balances = RowBalances.of(self.warehouse, self.name, source)
        customer_table = self._current_customers(customer_records_df)
        latest_versions = {
            "snapshot": source.latest(),
            "customers": customer_table.version(),
        }

        def join_customers(
            snapshot_df: DataFrame, versions: dict, refreshed: bool
        ) -> DataFrame:
            portfolio_df = snapshot_df.withColumnRenamed(DELTA_COLUMN, "copies")
            customers_df = customer_table.read(versions["customers"])
            weights_df = with_unit_weight(balances.table.read())
            enriched_df = join_lookup(
                portfolio_df,
                customers_df,
                "customer_id",
                CUSTOMER_ATTRIBUTES,
                weights_df,
            )
            return enriched_df.withColumn("refreshed", F.lit(refreshed))

        def load_full() -> Counts:
            enriched_df = join_customers(
                read_snapshot_as_deltas(source, latest_versions["snapshot"], balances),
                latest_versions,
                refreshed=False,
            )
            return {"rows_loaded": consumer.target.overwrite(enriched_df)}

        def load_incremental(old_versions: dict, new_versions: dict) -> Counts | None:
            changed_customers_df = _diff_customers(
                customer_table, old_versions["customers"], new_versions["customers"]
            )
            affected_df = null_safe_semi_join(
                consumer.target.read(), changed_customers_df, ["customer_id"]
            )
            start_id = old_versions["snapshot"]
            end_id = new_versions["snapshot"]
            with open_incremental_history(
                source, start_id, end_id, balances
            ) as history:
                return recompute_groups(
                    consumer.target,
                    history.deltas(start_id, end_id).unionByName(
                        affected_df, allowMissingColumns=True
                    ),
                    lambda keys_df: join_customers(
                        history.within(keys_df).deltas(None, end_id), new_versions, True
                    ),
                )

        def versions_exist(versions: dict) -> bool:
            has_customer_version = customer_table.has_version(versions["customers"])
            return has_customer_version and source.has_version(versions["snapshot"])

        pinned_versions = {customer_table.name: latest_versions["customers"]}
        return consumer.advance(
            latest_versions,
            load_full,
            load_incremental,
            versions_exist,
            reload_if_empty=False,
            pins=pinned_versions,
        )

    def _current_customers(self, customer_records_df: DataFrame) -> KeyedTable:
        table = self.warehouse.keyed_table(
            f"{self.name}_customers", ["customer_id"], RECORD_ORDER
        )
        projected_df = customer_records_df.select(
            "customer_id", *RECORD_ORDER, *CUSTOMER_ATTRIBUTES
        )
        processed_table = self.warehouse.table(f"{self.name}_records")
        with track_unprocessed_rows(
            projected_df, "record_id", processed_table, afresh=not table.exists()
        ) as new_df:
            if new_df is not None:
                valid_df = new_df.filter(F.isnotnull("customer_id"))
                table.merge(latest_per_key(valid_df, table.keys, RECORD_ORDER))
        return table


def _diff_customers(
    customer_table: KeyedTable, old_version: int, new_version: int
) -> DataFrame:
    # A customer whose attributes are all null gives the same join result as a missing customer.
    before_df, after_df = (
        df.select("customer_id", *CUSTOMER_ATTRIBUTES).dropna(
            "all", subset=CUSTOMER_ATTRIBUTES
        )
        for df in customer_table.differing_rows(old_version, new_version)
    )
    return compute_deltas(before_df, after_df)


def gold_two_source_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the join from the gold tag and earlier customer extracts, then refresh from both sources."""
    source = read_portfolio_history(spark, data_dir)
    customer_records_df = read_dataset(spark, data_dir, "customer_master")
    initial_records_df = customer_records_df.filter(
        F.col("extracted_at") < timestamp_literal("2025-06-22")
    )
    target = CustomerPortfolio(Warehouse.scratch(spark))
    target.refresh(source.as_it_stood(source.tagged("gold")), initial_records_df)
    target.refresh(source, customer_records_df)
    return target.read()
