"""Tests for line-level deduplication across documents."""

from millrace.llm.line_dedup import drop_shared_lines
from millrace.llm.queries import shared_line_removal
from millrace.llm.sql import SHARED_LINE_REMOVAL_SQL
from tests.llm.corpora import make_corpus_df, with_conflicting_columns
from tests.support import assert_same_rows, row_multiset, physical_plan, run_sql

BOILERPLATE_LINE = "é twenty code points"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_report_matches_reference_sql(spark, corpus_dir, either_size):
    report_df = shared_line_removal(spark, corpus_dir)
    assert "Python" not in physical_plan(report_df)
    assert_same_rows(report_df.toArrow(), run_sql(corpus_dir, SHARED_LINE_REMOVAL_SQL))


def test_counts_distinct_doc_ids_and_keeps_shared_lines_in_highest_id(spark):
    short_line = BOILERPLATE_LINE[:-1]
    rare_line = "a line that only two documents have"
    rows = [
        (None, f"\t{BOILERPLATE_LINE} \r\n{short_line}\n"),
        *[(1, f"{rare_line}\né TWENTY code points\n{short_line}")] * 2,
        (1, BOILERPLATE_LINE),
        (2, f"{BOILERPLATE_LINE}\n{short_line}\n{rare_line}\n{BOILERPLATE_LINE}"),
        (0, BOILERPLATE_LINE.upper()),
        (3, None),
    ]
    expected = [
        (None, f"{short_line}\n", 3, 1),
        *[(1, f"{rare_line}\n{short_line}", 3, 1)] * 2,
        (1, "", 1, 1),
        (*rows[4], 4, 0),
        (*rows[5], 1, 0),
        (3, None, 1, 0),
    ]
    cleaned_df = drop_shared_lines(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )
    assert row_multiset(cleaned_df.select(*RESULT_COLUMNS, "dropped")) == row_multiset(
        [(*row, "extra") for row in expected]
    )


def test_preserves_line_order_in_large_documents(spark):
    shared_lines = [f"this is shared line number {i}" for i in range(60_000)]
    short_lines = list(map(str, range(len(shared_lines))))
    text = "\n".join(
        line for pair in zip(shared_lines, short_lines, strict=True) for line in pair
    )
    cleaned_df = drop_shared_lines(
        make_corpus_df(spark, [(doc_id, text) for doc_id in range(3)])
    )
    text_by_id = dict(cleaned_df.select("doc_id", "text").collect())
    assert [text_by_id[doc_id].split("\n") for doc_id in range(3)] == [
        short_lines,
        short_lines,
        text.split("\n"),
    ]
