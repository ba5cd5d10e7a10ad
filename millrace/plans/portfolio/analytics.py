"""Analytical queries and price reports for the portfolio."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import all_not_null, has_new_value, is_true
from millrace.operators.dedup import latest_per_key, top_n_per_group
from millrace.operators.filters import apply_filter_spec
from millrace.operators.running import (
    min_following,
    previous_row,
    with_running_aggregates,
)
from millrace.plans.portfolio.commercial import (
    net_price_expr,
    with_segment_and_category,
)
from millrace.plans.portfolio.current import KEY, UPDATE_ORDER, get_current_rows

PLAIN_SALES_FILTER = {
    "version": "1.0.0",
    "filters": {
        "isin": {"currency": ["USD", "EUR", "COP"]},
        "notin": {"vendor_id": ["VEND-003", "VEND-010"]},
        "eq": {"is_eligible": True},
        "noteq": {"tax_rate": 0},
        "gt": {"price": 0},
        "lte": {"discount_percentage": 10},
        "gte": {"last_updated": datetime(2024, 7, 1)},
        "lt": {"received_at": datetime(2025, 6, 30)},
        "isnull": ["eligibility_reason"],
        "isnotnull": ["customer_id"],
    },
}
# Indexed by the grouping_id of a cube over segment and category.
_GRAINS = ["segment_category", "segment", "category", "total"]


def find_cheapest_vendors(feed: DataFrame) -> DataFrame:
    """Return the cheapest vendor and two lowest net prices per customer, material and currency."""
    term_columns = (
        "is_eligible",
        "price",
        "currency",
        "discount_percentage",
        "tax_rate",
    )
    valid_offers = get_current_rows(feed, *term_columns).filter(
        F.col("is_eligible")
        & (F.col("price") > 0)
        & F.isnotnull("currency")
        & F.col("discount_percentage").between(0, 100)
        & F.col("tax_rate").between(0, 100)
    )
    group_columns = ["customer_id", "material_code", "currency"]
    quotes = valid_offers.select(*group_columns, net_price_expr(), "vendor_id")
    cheapest = F.get("leaders", 0)
    second_cheapest = F.get("leaders", 1)
    return top_n_per_group(
        quotes, group_columns, ["net_price", "vendor_id"], limit=2
    ).select(
        *group_columns,
        cheapest["vendor_id"].alias("vendor_id"),
        cheapest["net_price"].alias("net_price"),
        F.col("group_rows").alias("vendor_count"),
        second_cheapest["net_price"].alias("next_price"),
    )


def find_price_changes(feed: DataFrame) -> DataFrame:
    """Return the updates that change a key's price, comparing them in event-time order."""
    history = feed.filter(all_not_null([*KEY, "last_updated"])).select(
        *KEY, *UPDATE_ORDER, "price", "currency", "received_at"
    )
    price = F.col("price")
    previous_price = F.col("previous.price")
    same_currency = F.col("currency").eqNullSafe(F.col("previous.currency"))
    return (
        with_running_aggregates(
            history,
            KEY,
            UPDATE_ORDER,
            previous=previous_row("price", "currency"),
            successor_arrival=min_following("received_at"),
        )
        .filter(F.isnotnull("previous") & has_new_value(price, previous_price))
        .select(
            "update_id",
            *KEY,
            "last_updated",
            price,
            previous_price.alias("previous_price"),
            F.when(same_currency, price - previous_price).alias("price_change"),
            is_true(F.col("received_at") > F.col("successor_arrival")).alias(
                "arrived_late"
            ),
        )
    )


def aggregate_eligibility(
    feed: DataFrame, customer_records: DataFrame, materials: DataFrame
) -> DataFrame:
    """Count offers, customers and vendors by segment and category, with subtotals and a total.

    A cube with two distinct counts would expand each row twelvefold. Instead, each segment and
    category is pre-aggregated to one row per customer and one per vendor before cubing.
    """
    offers = with_segment_and_category(
        get_current_rows(feed, "is_eligible"), feed, customer_records, materials
    )
    dimensions = ["segment", "category"]
    pre_aggregated = offers.groupingSets(
        [[*dimensions, "customer_id"], [*dimensions, "vendor_id"]],
        *dimensions,
        "customer_id",
        "vendor_id",
    ).agg(F.count("*").alias("offers"), F.count_if("is_eligible").alias("eligible"))
    id_columns = ["customer_id", "vendor_id"]
    grouping_sets = [
        [*dimensions, *id_columns],
        ["segment", *id_columns],
        ["category", *id_columns],
        id_columns,
    ]
    cubed = pre_aggregated.groupingSets(grouping_sets, *id_columns, *dimensions).agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("offers").alias("offers"),
        F.sum("eligible").alias("eligible"),
    )
    # Each offer is in both a customer row and a vendor row; sum only the former to count it once.
    offer_count, eligible_count = (
        F.sum(F.when(F.isnotnull("customer_id"), F.col(name)))
        for name in ("offers", "eligible")
    )
    return cubed.groupBy("grain", *dimensions).agg(
        offer_count.alias("offers"),
        eligible_count.alias("eligible_offers"),
        (eligible_count / offer_count).alias("eligible_share"),
        F.count("customer_id").alias("customer_count"),
        F.count("vendor_id").alias("vendor_count"),
    )


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest update per key, including keys that contain nulls."""
    return latest_per_key(
        read_dataset(spark, data_dir, "portfolio_feed"), KEY, UPDATE_ORDER
    )


def filter_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to standard, taxed sales terms using a declarative filter spec."""
    return apply_filter_spec(
        read_dataset(spark, data_dir, "portfolio_feed"), PLAIN_SALES_FILTER
    )


def best_net_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest eligible vendor per customer and material, after discount and tax."""
    return find_cheapest_vendors(read_dataset(spark, data_dir, "portfolio_feed"))


def price_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change with the previous price and a late-arrival flag."""
    return find_price_changes(read_dataset(spark, data_dir, "portfolio_feed"))


def portfolio_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commercial dashboard's eligibility metrics at all four grains."""
    read = partial(read_dataset, spark, data_dir)
    return aggregate_eligibility(
        *map(read, ("portfolio_feed", "customer_master", "material_catalog"))
    )
