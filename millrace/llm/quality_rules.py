"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

For independent rules, expected cost is minimised by running them in descending order of rejection
rate per unit cost. Both vary by corpus, so they are first estimated on a sample.
"""

import math
import time
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.batches import iter_utf8_bytes
from millrace.llm.corpus import unwrap_documents
from millrace.llm.profile import TextProfile
from millrace.llm.text import valid_utf8_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = (
    ", ".join(f"{name} long" for name in BASE_COUNTS)
    + ", base_failed boolean, failed_rule string, kept boolean"
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``measure``, an attribute of ``TextProfile``, is out of bounds."""

    measure: str
    low: float = -math.inf
    high: float = math.inf

    def rejects(self, profile: TextProfile) -> bool:
        """Return whether the measure falls outside the inclusive bounds."""
        return not self.low <= getattr(profile, self.measure) <= self.high


# Mostly adapted from Rae et al., "Scaling Language Models" (2021), appendix A.
DEFAULT_RULES = (
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.5),
    QualityRule("letterless_word_share", high=0.2),
    QualityRule("dup_line_share", high=0.5),
    QualityRule("capital_share", high=0.5),
    QualityRule("top_word_share", high=0.3),
    QualityRule("stutter_share", high=0.25),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean runtime in seconds per document, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    seconds: float


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Benchmark the rules on about ``sample_rows`` documents and rank by rejections per second.

    Only documents that pass the base checks are measured, since the others never reach a rule.
    Rules that reject nothing are ordered cheapest first. If no sampled document passes the base
    checks, the input order is preserved.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    measurements = (
        docs.sample(fraction=fraction, seed=0)
        .select(valid_utf8_text().alias("text"))
        .mapInArrow(
            partial(_benchmark_rules, rules=rules),
            "rule long, rejected long, seconds double",
        )
    )
    means = (
        measurements.groupBy("rule").agg(F.avg("rejected"), F.avg("seconds")).collect()
    )
    metrics_by_rule = {rule_index: metrics for rule_index, *metrics in means}
    estimates = [
        RuleEstimate(rule, *metrics_by_rule.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]
    resolution = time.get_clock_info("perf_counter").resolution
    return sorted(
        estimates,
        key=lambda e: (-e.rejection_rate / max(e.seconds, resolution), e.seconds),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, ``failed_rule`` and ``kept`` columns to each row.

    A document fails the base checks if it has fewer than 20 words (including null and empty texts)
    or if repeated 8-grams cover more than 30 percent of its words. The remaining documents are
    checked against the rules in the order given by ``estimate_rules``. That order affects runtime
    and ``failed_rule``, but never ``kept``. Each row is evaluated on its text alone, without a
    shuffle, so ids may be null or duplicated.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)
    ]
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _evaluate_document(text, ordered_rules)
                for text in iter_utf8_bytes(texts)
            ],
            arrow_type,
        )

    evaluated_docs = docs.select(
        F.struct("*").alias("document"),
        evaluate_batch(valid_utf8_text()).alias("verdict"),
    )
    return unwrap_documents(
        evaluated_docs, {name: F.col("verdict")[name] for name in schema.names}
    )


def _fails_base_checks(profile: TextProfile) -> bool:
    too_repetitive = 100 * profile.n_repeat_words > MAX_REPEAT_PERCENT * profile.n_words
    return profile.n_words < MIN_WORDS or too_repetitive


def _get_base_counts(profile: TextProfile) -> list[int]:
    return [getattr(profile, name) for name in BASE_COUNTS]


def _evaluate_document(text: bytes, rules: Sequence[QualityRule]) -> tuple:
    profile = TextProfile(text)
    if _fails_base_checks(profile):
        return *_get_base_counts(profile), True, None, False
    failed_rule = next((rule.measure for rule in rules if rule.rejects(profile)), None)
    return *_get_base_counts(profile), False, failed_rule, failed_rule is None


def _benchmark_rules(
    batches: Iterator[pa.RecordBatch], rules: Sequence[QualityRule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measurements = []
        for profile in map(TextProfile, iter_utf8_bytes(batch["text"])):
            if _fails_base_checks(profile):
                continue
            # Base counts are always computed, so cache them before timing. Each rule then runs on
            # a copy of the profile so that its timing is independent of the other rules.
            _get_base_counts(profile)
            for rule_index, rule in enumerate(rules):
                profile_copy = copy(profile)
                start_time = time.perf_counter()
                rejected = rule.rejects(profile_copy)
                seconds = time.perf_counter() - start_time
                measurements.append(
                    {"rule": rule_index, "rejected": int(rejected), "seconds": seconds}
                )
        if measurements:
            yield pa.RecordBatch.from_pylist(measurements)
