"""Toxicity scoring on text deobfuscated to remove leetspeak, spacing and repetition.

There is no built-in word list. The terms that indicate toxicity (whole words and the stems shared
by inflected forms) are learned from the labels, in whichever languages the corpus contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import slice_ranges, iter_slices
from millrace.llm.char_model import fit_character_costs
from millrace.llm.deobfuscation import Deobfuscator
from millrace.llm.labels import deduplicate_labels
from millrace.llm.logistic import fit_logistic, sigmoid
from millrace.llm.text import valid_utf8_text
from millrace.storage.scratch import materialize_temporarily

STEM_LENGTHS = (4, 5, 6, 7)
# A stem counts once per distinct word in a document, up to this cap, so it can be learned from few examples.
_MAX_VOTES = 3
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM]"


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model for deobfuscation, plus logistic regression weights for ``terms``.

    A term is either a whole word followed by a space, or a word stem.
    """

    character_costs: np.ndarray
    terms: list[str]
    weights: np.ndarray
    bias: float

    def restored(self, col_name: str = "text") -> Column:
        """Return the text column lowercased and deobfuscated."""
        return _deobfuscate_text(valid_utf8_text(col_name), self.character_costs)

    def score(self, col_name: str = "text") -> Column:
        """Return the probability that a text is toxic, based on the terms in its deobfuscated form.

        The score depends only on the text, so identical texts score the same. Null or empty text
        scores like any text with no learned terms. Surrounding clean text does not dilute the score.
        """

        @F.arrow_udf("double")
        def toxicity_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.character_costs)
            terms = pa.array(self.terms, pa.string())
            for batch in batches:
                margins = []
                for texts in iter_slices(batch):
                    row_ids, term_ids = _find_terms(deobfuscator.restore(texts), terms)
                    margins.append(
                        np.bincount(row_ids, self.weights[term_ids], len(texts))
                    )
                yield pa.array(sigmoid(np.concatenate(margins) + self.bias))

        return toxicity_scores(valid_utf8_text(col_name))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score() < threshold)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a ``ToxicityModel`` with the given hyperparameters.

    The language model is fitted on all documents. The classifier is trained on at most
    ``max_examples`` labeled documents, sampled by ID hash. Its features are the ``max_terms`` terms
    most associated with toxic documents, among those with a G statistic of at least ``min_evidence``.
    """

    max_examples: int = 25_000
    max_terms: int = 20_000
    min_evidence: float = 12.0
    ridge: float = 0.1

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train a model on ``docs`` and their ``labels``. Only the sampled texts are shuffled.

        Identical texts are deduplicated into one example, which is toxic if any duplicate is. If
        there are no toxic examples, the model scores every text as 0.
        """
        character_costs = fit_character_costs(docs)
        with materialize_temporarily(
            self._examples(docs, labels, character_costs)
        ) as examples_df:
            toxic_count, total_count = examples_df.agg(
                F.count_if(F.col("label") == 1), F.count("*")
            ).first()
            if not toxic_count:
                return ToxicityModel(character_costs, [], np.zeros(0), -np.inf)
            terms = self._telling_terms(examples_df, toxic_count / total_count)
            schema = "label int, terms array<long>"
            sample = examples_df.mapInArrow(
                partial(_extract_example_terms, terms=terms), schema
            ).toArrow()
        term_lists = sample["terms"].combine_chunks()
        row_ids = pc.list_parent_indices(term_lists).to_numpy()
        term_ids = term_lists.flatten().to_numpy()
        coefficients = fit_logistic(
            row_ids, term_ids, sample["label"].to_numpy(), len(terms), self.ridge
        )
        return ToxicityModel(character_costs, terms, *coefficients)

    def _examples(
        self, docs: DataFrame, labels: DataFrame, character_costs: np.ndarray
    ) -> DataFrame:
        hash_ordered_df = deduplicate_labels(labels).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        sampled_labels_df = F.broadcast(hash_ordered_df.limit(self.max_examples))
        return (
            docs.select("doc_id", valid_utf8_text().alias("text"))
            .join(sampled_labels_df, "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .select(
                "label", _deobfuscate_text(F.col("text"), character_costs).alias("text")
            )
        )

    def _telling_terms(self, examples_df: DataFrame, toxic_rate: float) -> list[str]:
        toxic, total = F.col("toxic"), F.col("total")

        def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
            return F.coalesce(
                observed * F.log(F.try_divide(observed, total * expected_rate)),
                F.lit(0.0),
            )

        g_statistic = 2 * (
            log_likelihood_ratio(toxic, toxic_rate)
            + log_likelihood_ratio(total - toxic, 1 - toxic_rate)
        )
        ranked_terms_df = (
            examples_df.mapInArrow(_count_terms, "term string, toxic long, total long")
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
            # A term's toxic rate must be at least halfway between the base rate and 1.
            .filter(
                (2 * toxic >= total * (1 + toxic_rate))
                & (g_statistic >= self.min_evidence)
            )
            .orderBy(g_statistic.desc(), "term")
        )
        return [row.term for row in ranked_terms_df.take(self.max_terms)]


def _deobfuscate_text(text: Column, character_costs: np.ndarray) -> Column:
    @F.arrow_udf("string")
    def restored_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(character_costs)
        for batch in batches:
            yield pa.concat_arrays(
                [deobfuscator.restore(texts) for texts in iter_slices(batch)]
            )

    return restored_texts(text)


def _extract_word_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and word ID, plus whole-word and stem arrays indexed by word ID."""
    unpunctuated = pc.replace_substring_regex(
        texts, _NON_ASCII_PUNCTUATION_PATTERN, " "
    ).cast(pa.binary())
    letters_only = [
        data.translate(_ASCII_NON_ALPHA_TO_SPACE) for data in unpunctuated.to_pylist()
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.array(letters_only, pa.binary()).view(pa.string())
    )
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    whole_words = pc.binary_join_element_wise(words.dictionary, "", " ")
    word_forms = [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS),
    ]
    return (
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
        words.indices.to_numpy(),
        word_forms,
    )


def _match_terms(
    row_ids: np.ndarray,
    word_ids: np.ndarray,
    word_forms: list[pa.Array],
    terms: pa.Array,
) -> tuple[np.ndarray, ...]:
    """Return the row index, index in ``terms`` and distinct word count of each (row, term) match."""
    term_ids = pc.index_in(pa.concat_arrays(word_forms), terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(word_forms), len(word_forms[0])).copy()
    # The longer stems of a short word equal its whole-word term, so avoid counting them again.
    term_ids[1:][term_ids[1:] == term_ids[0]] = -1
    has_match = (term_ids >= 0).any(axis=0)[word_ids]
    stride = max(len(word_forms[0]), len(terms), 1)
    row_ids, word_ids = np.divmod(
        pc.unique(row_ids[has_match] * stride + word_ids[has_match]).to_numpy(), stride
    )
    matched_ids = term_ids[:, word_ids]
    pair_keys, word_counts = np.unique(
        (row_ids * stride + matched_ids)[matched_ids >= 0], return_counts=True
    )
    return *np.divmod(pair_keys, stride), word_counts


def _find_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _match_terms(*_extract_word_terms(texts), terms)[:2]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_ranges(batch["text"]):
            row_ids, word_ids, word_forms = _extract_word_terms(
                batch["text"][row_slice]
            )
            terms = pa.concat_arrays(word_forms).unique()
            row_ids, term_ids, word_counts = _match_terms(
                row_ids, word_ids, word_forms, terms
            )
            capped_counts = np.minimum(word_counts, _MAX_VOTES)
            is_toxic = batch["label"].to_numpy()[row_slice][row_ids]
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": np.bincount(
                        term_ids.repeat(capped_counts * is_toxic), minlength=len(terms)
                    ),
                    "total": np.bincount(
                        term_ids.repeat(capped_counts), minlength=len(terms)
                    ),
                }
            )


def _extract_example_terms(
    batches: Iterator[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pa.array(terms, pa.string())
    for batch in batches:
        for row_slice in slice_ranges(batch["text"]):
            texts = batch["text"][row_slice]
            row_ids, term_ids = _find_terms(texts, vocabulary)
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            term_lists = pa.ListArray.from_arrays(offsets, term_ids)
            yield pa.record_batch(
                {"label": batch["label"][row_slice], "terms": term_lists}
            )
