"""Remove boilerplate lines shared by many documents, such as menus, footers and license notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import (
    KEY,
    join_decisions,
    text_hash,
    unwrap_documents,
    wrap_documents,
)
from millrace.llm.groups import TwoPhaseAggregate, with_group_totals
from millrace.llm.text import (
    ascii_lower,
    evaluate_once,
    strip_whitespace,
    text_or_empty,
)
from millrace.storage.scratch import materialize, materialize_temporarily

# A single 64-bit hash would collide at a trillion lines, so each line is keyed by two.
_LINE_HASH_KEY = ("line_hash_a", "line_hash_b")


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove each shared line from every document except the one with the largest id.

    Texts are split on line feeds, and lines are compared after stripping and lowercasing. A line is
    shared if it has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. Returns every input row with ``text`` reassembled in order, plus ``n_lines`` (the
    original line count) and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. A document that loses all
    its lines is kept with an empty text. Rows with the same id count as one document, as do all
    rows with a null id, which ranks lowest. Finding shared lines shuffles only hashes and
    positions.
    """
    with materialize_temporarily(_hash_lines(docs, min_chars)) as lines:
        decisions = materialize(_find_positions_to_drop(lines, min_documents))
    lines = F.split(text_or_empty("document.text"), "\n")
    drop_positions = F.col("dropped")
    cleaned_text = evaluate_once(
        lines, lambda items: _join_remaining_lines(items, drop_positions)
    )
    return unwrap_documents(
        join_decisions(wrap_documents(docs), decisions, "left"),
        {
            "text": F.when(drop_positions.isNull(), F.col("document.text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.array_size(drop_positions), F.lit(0)).cast(
                "long"
            ),
        },
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed_lines = F.transform(F.split(text_or_empty(), "\n"), strip_whitespace)
    hashes = (F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_HASH_KEY)
    return (
        docs.select("doc_id", text_hash(), "text")
        .select(*KEY, F.posexplode(trimmed_lines).alias("position", "line"))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(*KEY, "position", *hashes)
    )


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    # Groups are salted by doc_id, so the partial distinct counts can safely be summed.
    aggregates = {
        "documents": TwoPhaseAggregate(F.count_distinct(F.struct("doc_id")), F.sum),
        "owner": TwoPhaseAggregate(F.max("doc_id"), F.max),
    }
    is_shared = F.col("documents") >= min_documents
    return (
        with_group_totals(
            line_hashes, _LINE_HASH_KEY, ["doc_id"], aggregates, is_shared
        )
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(*KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )


def _join_remaining_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    return F.concat_ws(
        "\n", F.transform(keep_positions, lambda position: lines[position])
    )
