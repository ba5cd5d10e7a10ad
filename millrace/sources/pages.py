"""Extract records from paginated API responses, for any number of pulls at once.

Response bodies can be megabytes each, so responses are selected using a few summary metrics.
The bodies are read again only to extract their records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.json_text import is_json_object
from millrace.functions.predicates import is_true
from millrace.operators.joins import skew_safe_join
from millrace.session import limit_python_batch_size
from millrace.sources.page_json import field_type_counts, extract_record_values
from millrace.storage.scratch import materialize

RESPONSE_SCHEMA = """
    response_id bigint, pull_id bigint, page_number int, page_size int, http_status int,
    retry_after int, fetched_at timestamp_ntz, response_body string
"""
MAX_ATTEMPTS = 5
BACKOFF_BASE = 1.5


def _is_success() -> Column:
    return is_true(F.col("http_status") == 200) & is_json_object(F.col("response_body"))


def _record_texts() -> Column:
    return F.from_json("response_body", "data array<string>")["data"]


def _summarize_page_attempts(responses: DataFrame) -> DataFrame:
    """Summarize each requested page's attempts, retry wait time and first successful response."""
    page_window = Window.partitionBy("pull_id", "page_number").orderBy("response_id")
    prior_attempts_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    record_count = F.when(
        _is_success(), F.coalesce(F.array_size(_record_texts()), F.lit(0))
    )
    retry_delay = F.coalesce(
        F.col("retry_after"), F.pow(F.lit(BACKOFF_BASE), F.col("attempt") - 1)
    )
    succeeded = F.col("records").isNotNull()
    return (
        responses.withColumn("records", record_count)
        .drop("response_body")
        .withColumn("attempt", F.row_number().over(page_window))
        .filter(F.col("attempt") <= MAX_ATTEMPTS)
        .withColumn("earlier_successes", F.count("records").over(prior_attempts_window))
        .filter(F.col("earlier_successes") == 0)
        .withColumn(
            "wait", F.when(F.lead("attempt").over(page_window).isNotNull(), retry_delay)
        )
        .groupBy("pull_id", "page_number")
        .agg(
            F.count("*").alias("attempts"),
            F.sum("wait").alias("wait"),
            F.max("records").alias("records"),
            F.max(F.when(succeeded, F.col("response_id"))).alias("response_id"),
            F.max(F.col("records") >= F.col("page_size")).alias("full"),
        )
    )


class ApiPulls:
    """Paginated API pulls reconstructed from a table of responses.

    Each page uses the first successful response (status 200 with a JSON object body) among its
    first five attempts. A pull starts at page 1. It is 'complete' at its first non-full page or at
    ``max_pages``, or 'failed' at its first page without a successful response.
    """

    def __init__(self, responses: DataFrame, max_pages: int | None = None):
        self._responses = responses
        self._max_pages = max_pages
        pages = materialize(_summarize_page_attempts(responses))
        self._pages = skew_safe_join(
            pages, _find_terminal_pages(pages, max_pages), ["pull_id"], "inner"
        )
        self._tried = F.col("page_number").between(1, F.col("last_page"))

    def audit(self) -> DataFrame:
        """Return each pull's outcome and total records, attempts and wait up to its last page."""

        def sum_attempted_pages(name: str) -> Column:
            return F.coalesce(F.sum(F.when(self._tried, F.col(name))), F.lit(0))

        return self._pages.groupBy("pull_id", "outcome", "last_page").agg(
            sum_attempted_pages("records").alias("record_count"),
            sum_attempted_pages("attempts").alias("attempts"),
            sum_attempted_pages("wait").alias("wait_seconds"),
        )

    def cut_short(self) -> int:
        """Count the complete pulls that were truncated at ``max_pages`` with a full last page."""
        is_last = F.col("page_number") == F.col("last_page")
        return (
            self._pages.filter(is_last & F.col("full")).count()
            if self._max_pages
            else 0
        )

    def records(self, fields: Sequence[str]) -> DataFrame:
        """Return the records of complete pulls, with lineage columns and ``fields`` as strings.

        Write the result inside ``limit_python_batch_size`` to limit how many response bodies each
        worker holds in memory.
        """
        accepted_pages = self._pages.filter(
            self._tried & (F.col("outcome") == "complete")
        )
        accepted_responses = skew_safe_join(
            self._responses,
            accepted_pages.select("response_id"),
            ["response_id"],
            "left_semi",
        )
        lineage_columns = ["response_id", "pull_id", "page_number"]
        records = extract_record_values(F.col("response_body"), fields)
        return accepted_responses.select(
            *lineage_columns, F.posexplode(records).alias("index", "record")
        ).select(*lineage_columns, (F.col("index") + 1).alias("record_no"), "record.*")


def _find_terminal_pages(pages: DataFrame, max_pages: int | None) -> DataFrame:
    """Find the first page of each pull, starting from page 1, at which pagination stops.

    That page may have no response at all, so each page also adds page 1 and the next page as
    candidates. Two aggregations then find the last page without sorting a pull in a single task.
    """
    page_number = F.col("page_number")
    has_next_page = (
        F.col("full") & (page_number < max_pages) if max_pages else F.col("full")
    )
    is_current_page = F.col("candidate") == page_number
    return (
        pages.withColumn(
            "candidate",
            F.explode(F.array(F.lit(1), page_number, F.try_add(page_number, F.lit(1)))),
        )
        .filter(F.col("candidate") >= 1)
        .groupBy("pull_id", "candidate")
        .agg(
            F.bool_or(is_true(is_current_page & has_next_page)).alias("leads_on"),
            F.bool_or(is_current_page & F.col("records").isNotNull()).alias(
                "succeeded"
            ),
        )
        .filter(~F.col("leads_on"))
        .groupBy("pull_id")
        .agg(
            F.when(F.min_by("succeeded", "candidate"), "complete")
            .otherwise("failed")
            .alias("outcome"),
            F.min("candidate").alias("last_page"),
        )
    )


def count_field_types(
    responses: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Count records and pulls by field name and JSON type across all successful responses.

    A declared field that is missing from a record is counted under the type 'absent'. Pages are
    pre-aggregated as they are parsed, in small batches.
    """
    counts = (
        responses.filter(_is_success())
        .select(
            "pull_id",
            F.inline(field_type_counts(F.col("response_body"), declared_fields)),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.count_distinct("pull_id").alias("pull_count"),
        )
        .withColumn("declared", F.col("field_name").isin(*declared_fields))
    )
    with limit_python_batch_size(responses.sparkSession):
        return materialize(counts)
