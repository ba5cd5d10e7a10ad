"""Select the current record for each customer and look up its country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import join_lookup

RECORD_ORDER = ("extracted_at", "record_id")


def get_current_customers(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record for each non-null ``customer_id``."""
    keyed_records = records.filter(F.isnotnull("customer_id")).select(
        "customer_id", *RECORD_ORDER, *columns
    )
    return latest_per_key(keyed_records, ["customer_id"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )


def with_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``country`` name looked up by ``country_code``, or null if there is no match."""
    return join_lookup(
        customers, countries, "country_code", {"country_name": "country"}
    )
