"""Restoring disguised text and scoring it. All insults and disguises are made up for the tests."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from millrace.frames import create_small_frame
from millrace.llm import char_model
from millrace.llm.deobfuscation import Deobfuscator, build_lattice
from millrace.llm.logistic import fit_logistic, sigmoid
from millrace.llm.queries import toxicity_scores
from millrace.llm.toxicity import ToxicityTrainer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import row_multiset, scale_dir

INSULTS = ["idiot", "stupid", "moron", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$tup1d": "stupid",
    "st*pid": "stupid",
    "m o r o n": "moron",
    "m  o  r  o  n": "moron",
    "i. d. i. o. t": "idiot",
    "s - 7 - u - p - 1 - d": "stupid",
    "l o  s - e.r": "loser",
    "m.0.r.0.n": "moron",
    "l-o-s-3-r": "loser",
    "stu_pid": "stupid",
    "stuuuuupid": "stupid",
    "st" + "u" * 100_000 + "pid": "stupid",
    "iddiot": "idiot",
    "m0000r0n": "moron",
    "worthle$$": "worthless",
    "idi\N{ZERO WIDTH SPACE}ot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [
        (n, f"{generate_text(n, 60)} {rng.choice(INSULTS) * toxic}")
        for n, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0)]
    labels_df = create_small_frame(
        spark, labels + edge_case_labels, "doc_id long, label int"
    )
    return ToxicityTrainer().fit(
        with_conflicting_columns(make_corpus_df(spark, rows * 2)), labels_df
    )


def text_cost(text, costs):
    symbols = char_model.build_symbol_table()[char_model.to_code_points(f"   {text} ")]
    columns = [symbols[3 - lag : len(symbols) - lag] for lag in range(4)]
    return costs[char_model.encode_ngrams(columns)].sum()


@pytest.mark.parametrize(
    "stretch",
    ["1d10t", "m.0.r.0n", "l*s3rrr", "a b c", "t - h. 3", "7h3", "b2b", "xx1"],
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    candidate_costs = {}
    for path in product(*build_lattice(stretch)):
        text = "".join(output for output, _ in path)
        cost = text_cost(text, model.character_costs) + sum(cost for _, cost in path)
        candidate_costs[text] = min(cost, candidate_costs.get(text, cost))
    decoded = Deobfuscator(model.character_costs).decode(stretch)
    assert candidate_costs[decoded] == pytest.approx(
        min(candidate_costs.values()), abs=1e-3
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    plain_texts = [
        generate_text(1000, 300),
        "a little better!! in 2024, $15 + 30% *** good***",
        "",
    ]
    plain_texts += ["steps 1. 2. 3. follow", "plan a - b", "m    o    r    o    n"]
    expected = {
        f"The {obfuscated} was": f"the {original} was"
        for obfuscated, original in OBFUSCATED_INSULTS.items()
    }
    expected |= {text: text for text in plain_texts}
    docs_df = make_corpus_df(spark, enumerate(expected))
    assert dict(docs_df.select("text", model.restored()).collect()) == expected


def test_batch_deobfuscation_matches_per_row_results(model):
    texts = [
        "m o",
        "r o n",
        "",
        "a",
        "a",
        "a",
        "1",
        "d",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    decoder = Deobfuscator(model.character_costs)
    per_row_results = [decoder.restore(pa.array([text]))[0] for text in texts]
    assert list(decoder.restore(pa.array(texts))) == per_row_results


def test_drops_text_with_single_obfuscated_insult_regardless_of_length(spark, model):
    clean_rows = [
        (1, text) for text in [*EDGE_CASE_TEXTS, None, generate_text(7, 200_000)]
    ]
    toxic_rows = [
        (None, f"{generate_text(8, 30)} {obfuscated} {generate_text(9, 30)}")
        for obfuscated in OBFUSCATED_INSULTS
    ]
    toxic_rows.append((2, generate_text(7, 200_000) + " 1d10t"))
    filtered_df = model.drop_toxic(
        with_conflicting_columns(make_corpus_df(spark, clean_rows + toxic_rows))
    )
    assert row_multiset(filtered_df.select("doc_id", "text", "score")) == row_multiset(
        [(*row, "extra") for row in clean_rows]
    )


def test_language_model_counts_all_texts_and_probabilities_sum_to_one(spark):
    costs = char_model.fit_character_costs(
        make_corpus_df(spark, [(1, "abc, ABC"), (2, None), (3, "abd")])
    )
    probs_after_ab = np.exp(
        -costs.reshape(-1, char_model.NUM_SYMBOLS)[char_model.NUM_SYMBOLS + 2]
    )
    assert probs_after_ab.sum() == pytest.approx(1, abs=1e-4)
    assert list(np.argsort(-probs_after_ab)[:2]) == [3, 4]


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.random((200, 12)) < 0.2
    labels = rng.integers(0, 2, 200)
    weights, bias = fit_logistic(*np.nonzero(features), labels, 12, ridge=0.5)
    residuals = sigmoid(features @ weights + bias) - labels
    assert np.abs(features.T @ residuals + 0.5 * weights).max() < 1e-3


def test_scores_every_document(spark, corpus_dir):
    scores = toxicity_scores(spark, corpus_dir).collect()
    assert row_multiset([row[:1] for row in scores]) == row_multiset(
        table_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = scale_dir("sf0.1")
    is_toxic = dict(table_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out = toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (is_toxic.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
