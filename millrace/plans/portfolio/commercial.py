"""Enrich the portfolio with master data and apply commercial rules."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.predicates import all_not_null, is_true
from millrace.functions.pricing import net_price
from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import join_lookup, skew_safe_join
from millrace.operators.rules import with_best_matching_rule
from millrace.operators.skew import with_unit_weight, get_shuffle_partitions
from millrace.plans import REPORTING_TIME
from millrace.plans.customers.current import get_current_customers, with_country
from millrace.plans.portfolio.current import KEY, get_current_rows
from millrace.run import JobReport, report
from millrace.storage.scratch import materialize_temporarily
from millrace.storage.warehouse import Warehouse

ELIGIBILITY_TABLE = "portfolio_eligibility"
_RULE_DIMENSIONS = ("segment", "category", "vendor_id")
_OFFER_KEY = ("sales_org", "material_code", "vendor_id")


def net_price_expr() -> Column:
    """Return the expression for a portfolio row's price after discount and tax."""
    return net_price(*map(F.col, ("price", "discount_percentage", "tax_rate"))).alias(
        "net_price"
    )


def _with_active_rule(
    df: DataFrame, rules: DataFrame, rule_kind: str, as_of: date, *output_columns: str
) -> DataFrame:
    """Add a ``rule`` struct: the ID and outputs of the best ``rule_kind`` rule on ``as_of``."""
    is_inactive = is_true((F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of))
    active_rules = rules.filter((F.col("rule_kind") == rule_kind) & ~is_inactive)
    return with_best_matching_rule(
        df,
        active_rules.select(*_RULE_DIMENSIONS, "priority", "rule_id", *output_columns),
        _RULE_DIMENSIONS,
        precedence=[-F.col("priority").cast("bigint"), F.col("rule_id")],
    )


def get_current_offers(vendor_products: DataFrame) -> DataFrame:
    """Return the latest offer per sales organisation, material and vendor."""
    return latest_per_key(
        vendor_products.filter(all_not_null(_OFFER_KEY)), _OFFER_KEY, ["offer_id"]
    )


def evaluate_segment_eligibility(
    customers: DataFrame, offers: DataFrame, rules: DataFrame, as_of: date
) -> DataFrame:
    """Evaluate each offer's eligibility once per customer segment in its sales organisation.

    Customers in the same organisation and segment get the same result, which avoids evaluating
    the rules on the much larger set of customer-offer pairs.
    """
    org_segments = customers.select("sales_org", "segment").distinct()
    segment_offers = skew_safe_join(offers, org_segments, ["sales_org"], "inner")
    with_rule = _with_active_rule(
        segment_offers, rules, "eligibility", as_of, "is_eligible", "reason"
    )
    return with_rule.select(
        "segment",
        *_OFFER_KEY,
        "rule.rule_id",
        is_true(F.col("rule.is_eligible")).alias("is_eligible"),
        F.nvl2("rule", "rule.reason", F.lit("no rule")).alias("eligibility_reason"),
        F.col("list_price").alias("price"),
        "currency",
    )


def build_eligibility(
    customer_records: DataFrame,
    materials: DataFrame,
    vendor_products: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    as_of: date,
) -> JobReport:
    """Stage the master data, then overwrite the eligibility table with each customer's offers."""

    def stage(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(f"staged_{name}")
        table.overwrite(df)
        return table.read()

    customers = stage(
        "customers", get_current_customers(customer_records, "sales_org", "segment")
    )
    categories = stage("materials", materials.select("material_code", "category"))
    offers = stage("offers", get_current_offers(vendor_products))
    matched_offers = skew_safe_join(offers, categories, ["material_code"], "inner")
    join_keys = ["sales_org", "segment"]
    with materialize_temporarily(
        evaluate_segment_eligibility(customers, matched_offers, rules, as_of)
    ) as segment_offers:
        # The join fans out each customer to many offers, so input-sized tasks would be too few.
        repartitioned = customers.repartition(
            get_shuffle_partitions(warehouse.spark), "customer_id"
        )
        customer_offers = skew_safe_join(
            repartitioned, segment_offers, join_keys, "inner", nulls_match=True
        )
        rows_loaded = warehouse.table(ELIGIBILITY_TABLE).overwrite(
            customer_offers.drop(*join_keys)
        )
    return report(ELIGIBILITY_TABLE, rows_loaded=rows_loaded)


def with_segment_and_category(
    df: DataFrame, feed: DataFrame, customer_records: DataFrame, materials: DataFrame
) -> DataFrame:
    """Add the customer's ``segment`` and the material's ``category``, or null if unmatched.

    Hot keys are detected on ``feed``, the source of ``df``, so that ``df`` is computed only once.
    """
    customers = get_current_customers(customer_records, "segment")
    key_weights = with_unit_weight(feed)
    with_segment = join_lookup(df, customers, "customer_id", ["segment"], key_weights)
    return join_lookup(
        with_segment, materials, "material_code", ["category"], key_weights
    )


def price_portfolio(
    feed: DataFrame,
    customer_records: DataFrame,
    materials: DataFrame,
    rules: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute net prices for current rows, using the best rule's discount or else the row's own."""
    current_df = get_current_rows(
        feed, "price", "currency", "discount_percentage", "tax_rate"
    )
    enriched_df = with_segment_and_category(
        current_df, feed, customer_records, materials
    )
    discount_rules = rules.filter(F.isnotnull("discount_percentage"))
    return (
        _with_active_rule(
            enriched_df, discount_rules, "pricing", as_of, "discount_percentage"
        )
        .select(
            *KEY,
            "price",
            "currency",
            "rule.rule_id",
            F.coalesce("rule.discount_percentage", "discount_percentage").alias(
                "discount_percentage"
            ),
            "tax_rate",
        )
        .select("*", net_price_expr())
    )


def enrich_updates(
    feed: DataFrame,
    customer_records: DataFrame,
    countries: DataFrame,
    materials: DataFrame,
) -> DataFrame:
    """Add customer, country and material attributes without dropping or duplicating updates."""
    customers = with_country(
        get_current_customers(customer_records, "segment", "country_code"), countries
    )
    customer_aliases = {"segment": "customer_segment", "country": "country"}
    material_aliases = {"category": "material_category", "is_active": "material_active"}
    with_customer = join_lookup(feed, customers, "customer_id", customer_aliases)
    return join_lookup(
        with_customer,
        materials,
        "material_code",
        material_aliases,
        with_unit_weight(feed),
    )


def portfolio_eligibility_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of purchase eligibility by customer, material and vendor."""
    inputs = (
        "customer_master",
        "material_catalog",
        "vendor_products",
        "commercial_rules",
    )
    warehouse = Warehouse.scratch(spark)
    read = partial(read_dataset, spark, data_dir)
    build_eligibility(*map(read, inputs), warehouse, REPORTING_TIME.date())
    return warehouse.table(ELIGIBILITY_TABLE).read()


def portfolio_commercial_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current portfolio with its rule discounts and net prices, and return the table."""
    inputs = (
        "portfolio_feed",
        "customer_master",
        "material_catalog",
        "commercial_rules",
    )
    target = Warehouse.scratch(spark).table("portfolio_priced")
    read = partial(read_dataset, spark, data_dir)
    target.overwrite(price_portfolio(*map(read, inputs), REPORTING_TIME.date()))
    return target.read()


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each update with its customer's segment and country and its material's attributes."""
    read = partial(read_dataset, spark, data_dir)
    updates = read("portfolio_feed").select("update_id", "customer_id", "material_code")
    return enrich_updates(
        updates, *map(read, ("customer_master", "countries", "material_catalog"))
    )
