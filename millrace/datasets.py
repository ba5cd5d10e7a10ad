"""Input table schemas, declared explicitly to avoid a schema inference job on every read."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.pages import RESPONSE_SCHEMA

_PORTFOLIO_COLUMNS_DDL = """
    customer_id string, material_code string, vendor_id string, is_eligible boolean,
    eligibility_reason string, price decimal(10,2), currency string,
    discount_percentage decimal(5,2), tax_rate decimal(5,2), last_updated timestamp_ntz
"""

SCHEMAS = {
    "commercial_rules": """
        rule_id bigint, rule_kind string, segment string, category string, vendor_id string,
        priority int, is_eligible boolean, reason string, discount_percentage decimal(5,2),
        valid_from date, valid_to date
    """,
    "countries": "country_code string, country_name string, tax_rate decimal(5,2)",
    "coverage_pages": RESPONSE_SCHEMA,
    "coverage_reports": """
        report_id bigint, received_at timestamp_ntz, report_year int, report_month int,
        fund string, companies int, total_affiliates int, workers int, voluntary int,
        pensioners int, loyalty int, entitled_others int, dependants int, total_covered int
    """,
    "customer_master": """
        record_id bigint, extracted_at timestamp_ntz, customer_id string, full_name string,
        birth_date string, country_code string, sales_org string, source_system string,
        segment string, account_status string, parent_customer_id string, tax_number string,
        email string, credit_limit string, payment_days string, notes string
    """,
    "file_entries": """
        entry_id bigint, entry_kind string, file_path string, partition_day date,
        size_bytes bigint, modified_at timestamp_ntz, snapshot_id bigint
    """,
    "material_catalog": """
        material_code string, description string, category string, is_active boolean
    """,
    "partner_feed": """
        update_id bigint, received_at timestamp_ntz, vendor_id string, material_code string,
        price decimal(10,2), last_updated timestamp_ntz
    """,
    "portfolio_changelog": f"""
        commit_snapshot_id bigint, change_ordinal int, change_type string, {_PORTFOLIO_COLUMNS_DDL}
    """,
    "portfolio_feed": f"update_id bigint, received_at timestamp_ntz, {_PORTFOLIO_COLUMNS_DDL}",
    "portfolio_snapshots": """
        snapshot_id bigint, committed_at timestamp_ntz, commit_kind string,
        consumer_tags array<string>
    """,
    "store_requests": """
        request_id bigint, load_no int, request_kind string, pk string, sk string,
        gsi1_pk string, gsi1_sk string, gsi2_pk string, gsi2_sk string, payload string
    """,
    "vendor_products": """
        offer_id bigint, vendor_id string, material_code string, sales_org string,
        list_price decimal(10,2), currency string
    """,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read an input table as a file stream that includes both existing and new files.

    File names must not contain glob characters such as ``[``, or Spark duplicates their rows.
    """
    # The default maxFileAge would skip files more than a week older than the latest file seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", **options
    )
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(dataset_path(data_dir, "{" + name + "}"))
