"""Tests for the quality rule cascade."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.profile import TextProfile
from millrace.llm.quality_rules import (
    DEFAULT_RULES,
    QualityRule,
    apply_quality_rules,
    estimate_rules,
)
from millrace.llm.queries import quality_rule_verdicts
from millrace.llm.sql import BASE_QUALITY_COUNTS_SQL
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, row_multiset, run_sql

WORDS = generate_text(3, 60).split()
FAILING_TEXT_BY_RULE = {
    "mean_word_length": " ".join(word * 4 for word in WORDS),
    "symbols_per_word": " #".join(WORDS),
    "bullet_line_share": "".join(f"-{word}{i}\n" for i, word in enumerate(WORDS)),
    "ellipsis_line_share": "".join(f"{word}{i}…\n" for i, word in enumerate(WORDS)),
    "letterless_word_share": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(WORDS)
    ),
    "dup_line_share": " ".join(WORDS) + "\nread more" * 4,
    "capital_share": " ".join(WORDS).upper(),
    "top_word_share": " cheap ".join(WORDS),
    "stutter_share": " ".join(f"{word} {word}" for word in WORDS),
}


def test_base_counts_match_sql_and_cascade_matches_full_evaluation(spark, corpus_dir):
    results = quality_rule_verdicts(spark, corpus_dir).toArrow()
    expected = run_sql(corpus_dir, BASE_QUALITY_COUNTS_SQL)
    assert_same_rows(results.drop_columns("kept"), expected)
    text_by_id = dict(table_rows(corpus_dir, "documents", "doc_id", "text"))
    for row in results.to_pylist():
        profile = TextProfile((text_by_id[row["doc_id"]] or "").encode())
        failures = [rule.rejects(profile) for rule in DEFAULT_RULES]
        assert row["kept"] == (not row["base_failed"] and not any(failures))


@given(st.lists(st.sampled_from(["a", "b"]), max_size=60))
def test_repeated_word_count_matches_brute_force_ngram_coverage(words):
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    assert TextProfile(" ".join(words).encode()).n_repeat_words == len(
        covered_positions
    )


def test_each_rule_rejects_its_failing_text_and_input_columns_are_preserved(spark):
    rows = [
        *enumerate(FAILING_TEXT_BY_RULE.values()),
        *[(None, generate_text(4, 80))] * 2,
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )
    expected = [
        (doc_id, rule, False, "extra")
        for doc_id, rule in enumerate(FAILING_TEXT_BY_RULE)
    ]
    expected += [(None, None, True, "extra")] * 2
    assert row_multiset(
        result_df.select("doc_id", "failed_rule", "kept", "verdict")
    ) == row_multiset(expected)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = make_corpus_df(
        spark, [(i, generate_text(i, 2000 + 2000 * (i % 2))) for i in range(40)]
    )
    passing_rule = QualityRule("n_symbols", high=9)
    costly_rule = QualityRule("distinct_word_share", low=1)
    cheap_rule = QualityRule("n_words", high=3000)
    estimates = estimate_rules(docs_df, [passing_rule, costly_rule, cheap_rule])
    assert [(e.rule, e.rejection_rate) for e in estimates] == [
        (cheap_rule, 0.5),
        (costly_rule, 1),
        (passing_rule, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    docs_df = make_corpus_df(spark, [(1, generate_text(1, 50))])
    invalid_rule = QualityRule("no_such_measure")
    result_df = apply_quality_rules(
        docs_df, [QualityRule("n_words", high=1), invalid_rule], sample_rows=0
    )
    assert result_df.first().failed_rule == "n_words"
    with pytest.raises(Exception, match="no_such_measure"):
        apply_quality_rules(docs_df, [invalid_rule], sample_rows=0).collect()


def test_rule_results_agree_with_quality_labels(spark, sample_dir):
    label_by_id = dict(table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_rule_verdicts(spark, sample_dir).filter("not base_failed").collect()
    matches = [
        row.kept == label_by_id[row.doc_id] for row in rows if row.doc_id in label_by_id
    ]
    assert sum(matches) >= 0.99 * len(matches)
