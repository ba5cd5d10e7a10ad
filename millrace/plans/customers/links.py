"""Resolve account ownership hierarchies and cluster duplicate customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.functions.text import ascii_lower, remove_whitespace
from millrace.operators.graph import (
    connected_components,
    find_roots,
    link_by_shared_token,
)
from millrace.operators.joins import skew_safe_join
from millrace.plans.customers.current import get_current_customers

IDENTIFIERS = ("tax_number", "email")


def find_ownership_roots(records: DataFrame) -> DataFrame:
    """Return each customer's root account, depth in the ownership hierarchy and group size."""
    roots = find_roots(
        get_current_customers(records, "parent_customer_id").toDF("node", "parent")
    )
    group_sizes = roots.groupBy("root").count()
    return skew_safe_join(roots, group_sizes, ["root"]).toDF(
        "customer_id", "root_id", "depth", "group_size"
    )


def find_duplicate_clusters(records: DataFrame) -> DataFrame:
    """Cluster customers by shared identifiers and return each one's cluster ID and size.

    The cluster ID is the smallest customer ID in the cluster.
    """
    keyed_records = records.filter(F.isnotnull("customer_id")).withColumnRenamed(
        "customer_id", "node"
    )
    tokens = [
        F.concat(F.lit(f"{name}:"), ascii_lower(remove_whitespace(name)))
        for name in IDENTIFIERS
    ]
    node_tokens = keyed_records.select(
        "node", F.explode(F.array(*tokens)).alias("token")
    ).dropna()
    non_root_nodes = connected_components(link_by_shared_token(node_tokens))
    cluster_sizes = non_root_nodes.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    clustered = (
        keyed_records.select("node")
        .distinct()
        .join(non_root_nodes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    with_sizes = skew_safe_join(clustered, cluster_sizes, ["component"]).fillna(
        {"size": 1}
    )
    return with_sizes.toDF("customer_id", "cluster_id", "cluster_size")


def customer_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's root account, or nulls if its ownership chain contains a cycle."""
    return find_ownership_roots(read_dataset(spark, data_dir, "customer_master"))


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared tax number or email."""
    return find_duplicate_clusters(read_dataset(spark, data_dir, "customer_master"))
