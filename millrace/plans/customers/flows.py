"""Job definitions for the recurring bronze, silver and gold customer loads."""

from millrace.plans.customers.layers import (
    clean_customer_table,
    load_raw_customers,
    merge_clean_customers,
    publish_customer_analytics,
    read_customer_files,
)
from millrace.plans.runner import Environment, Job
from millrace.run import JobReport


def _load_customer_bronze(env: Environment) -> JobReport:
    """Load bronze from the CSV files set in ``customer_files``, or ``customer_master`` if unset."""
    if "customer_files" in env.settings:
        records = read_customer_files(
            env.warehouse.spark, env.settings["customer_files"]
        )
    else:
        records = env.read("customer_master")
    return load_raw_customers(records, env.warehouse.table("customer_bronze"), env.run)


def _merge_customer_silver(env: Environment) -> JobReport:
    records = env.warehouse.read("customer_bronze")
    consumer = env.prepared(clean_customer_table(env.warehouse))
    return merge_clean_customers(
        records, env.read("countries"), consumer, env.warehouse
    )


def _publish_customer_gold(env: Environment) -> JobReport:
    customers = clean_customer_table(env.warehouse).target.read()
    target = env.warehouse.keyed_table("customer_gold", ["customer_id"])
    return publish_customer_analytics(
        customers, env.read("portfolio_feed"), target, env.restart
    )


CUSTOMER_JOBS = {
    "bronze": Job(_load_customer_bronze),
    "silver": Job(_merge_customer_silver, needs=["bronze"]),
    "gold": Job(_publish_customer_gold, needs=["silver"]),
}
