"""Weighted source mixing using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document, plus a
sample for the fractional remainder. Each document has its own inclusion probability. Documents are
ranked by the odds of a uniform random number divided by the odds of that probability, and a fixed
number are selected.

Document sizes are heavy-tailed, so a fixed document count would still give a high-variance word
count. Sampling is therefore stratified by size band.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import (
    KEY,
    join_decisions,
    text_hash,
    unwrap_documents,
    wrap_documents,
)
from millrace.llm.text import evaluate_once, text_or_empty, word_count
from millrace.operators.joins import join_one_to_one, skew_safe_join
from millrace.storage.scratch import materialize

_SAMPLING_UNIT_KEY = (*KEY, "source")
_BANDS_PER_DOUBLING = 4
# The default preference favours full documents over fragments and is 0.5 at this word count.
_NEUTRAL_WORDS = 200
_RANDOM_BITS = 52


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (``source``, ``weight``) rows, assigned round-robin in code point order, null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weight_cycle])[
        source_index % len(weight_cycle)
    ]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


@dataclass(frozen=True)
class SourceMixer:
    """Samples ``total_share`` of a corpus's words, allocated across sources by weight.

    No document is sampled more than ``max_copies`` times; a capped source's shortfall is
    redistributed to the others by weight. ``preference`` names a column with values from 0 to 1,
    such as a quality score, that raises a document's inclusion probability within its source
    without changing the source's total.
    """

    total_share: float = 1.0
    max_copies: int = 3
    preference: str | None = None
    seed: int = 0

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per document and its number of ``copies``.

        ``size``, ``source_size`` and ``target`` are word counts. ``weights`` has one (``source``,
        ``weight``) row per source. Null is treated as a regular source, and a source without a
        positive weight contributes nothing. A document with no words gets only its source's
        guaranteed copies. Rows with the same id, text and source are sampled together as one
        document with ``repeats`` above 1. Random numbers are hashes of the seed and the document,
        so results are deterministic across reruns, task retries and partitionings.
        """
        units = materialize(self._units(docs))
        strata = materialize(
            _build_strata(
                self._with_targets(_aggregate_bands_by_source(units), weights)
            )
        )
        stratum_counts = strata.select("source", "band", F.col("units").alias("count"))
        stratified_units = skew_safe_join(
            units,
            strata,
            ["source", "band"],
            "inner",
            nulls_match=True,
            counts=stratum_counts,
        )
        is_sampled = F.col("rank") <= F.col("sample_size")
        copies = (F.col("certain") + is_sampled.cast("int")).alias("copies")
        ranked_units = _rank_within_stratum(self._with_pareto_key(stratified_units))
        return ranked_units.select(
            *_SAMPLING_UNIT_KEY, "repeats", "size", "source_size", "target", copies
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per planned copy."""
        copy_counts = materialize(
            self.plan(docs, weights)
            .filter("copies > 0")
            .select(*_SAMPLING_UNIT_KEY, "copies")
        )
        sampled_docs = join_decisions(
            wrap_documents(docs, "source"), copy_counts, "inner", _SAMPLING_UNIT_KEY
        )
        return unwrap_documents(
            sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        )

    def _units(self, docs: DataFrame) -> DataFrame:
        raw_preference = F.col(self.preference) if self.preference else F.lit(None)
        doc_sizes = docs.select(
            "doc_id",
            text_hash(),
            "source",
            word_count(text_or_empty()).alias("size"),
            F.nanvl(raw_preference.cast("double"), F.lit(None)).alias("given"),
        )
        preference = F.coalesce(
            F.max("given"), F.col("size") / (F.col("size") + _NEUTRAL_WORDS)
        )
        # Cast to decimal because, unlike doubles, decimal sums do not depend on row order.
        clamped_preference = F.greatest(F.lit(0), F.least(F.lit(1), preference)).cast(
            "decimal(7,6)"
        )
        total_words = F.col("size") * F.count("*")
        return doc_sizes.groupBy(*_SAMPLING_UNIT_KEY, "size").agg(
            F.count("*").alias("repeats"),
            clamped_preference.alias("preference"),
            F.floor(_BANDS_PER_DOUBLING * F.log2(total_words + 1)).alias("band"),
        )

    def _with_targets(self, sources: DataFrame, weights: DataFrame) -> DataFrame:
        """Add each source's target word count using weighted water-filling with per-source caps.

        Sources are sorted by cap per unit weight. Each yields a candidate level (words per unit
        weight) by assuming that all preceding sources are capped and the rest share the remaining
        words. The true level is the maximum candidate.
        """
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        cap = F.col("source_size") * self.max_copies
        window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def subtract_preceding(total: Column, value: Column) -> Column:
            return total - F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

        remaining_words = subtract_preceding(
            F.sum("source_size").over(all_rows) * self.total_share, cap
        )
        remaining_weight = subtract_preceding(F.sum(weight).over(all_rows), weight)
        return (
            join_one_to_one(sources, weights.select("source", "weight"), ["source"])
            .withColumn(
                "level",
                F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0),
            )
            .withColumn("target", F.least(cap, weight * F.max("level").over(all_rows)))
        )

    def _with_pareto_key(self, units: DataFrame) -> DataFrame:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *_SAMPLING_UNIT_KEY), 64 - _RANDOM_BITS
        )
        uniform = (random_bits + 0.5) / 2.0**_RANDOM_BITS
        fraction = F.col("fraction")
        probability = _inclusion_probability(F.col("preference"))
        pareto_key = F.try_divide(
            uniform * (1 - probability), (1 - uniform) * probability
        )
        # Invert the key for an average document, giving an order-preserving, near-uniform value.
        quantile = F.try_divide(
            F.col("key") * fraction, F.col("key") * fraction + 1 - fraction
        )
        bucket = F.floor(F.coalesce(quantile, uniform) * F.ceil(F.sqrt("units")))
        return units.withColumn("key", pareto_key).withColumn("part", bucket)


def _inclusion_probability(preference: Column) -> Column:
    """Return a probability whose word-weighted mean over a source equals its ``fraction``."""
    fraction = F.col("fraction")
    return fraction + fraction * (1 - fraction) * (
        preference - F.col("mean_preference")
    )


def _aggregate_bands_by_source(units: DataFrame) -> DataFrame:
    """Return one row per source with the totals for each of its size bands (at most 252)."""
    total_words = F.col("size") * F.col("repeats")
    band_totals = units.groupBy("source", "band").agg(
        F.count("*").alias("units"),
        F.sum(total_words).alias("words"),
        F.sum(total_words * F.col("preference")).alias("preferred"),
    )
    band_struct = F.struct(
        "band", "units", "words", F.col("preferred").cast("double").alias("preferred")
    )
    mean_preference = F.try_divide(F.sum("preferred").cast("double"), F.sum("words"))
    return band_totals.groupBy("source").agg(
        F.sort_array(F.collect_list(band_struct), asc=False).alias("bands"),
        F.sum("words").alias("source_size"),
        F.coalesce(mean_preference, F.lit(0.0)).alias("mean_preference"),
    )


def _build_strata(sources: DataFrame) -> DataFrame:
    """Return one row per source and band, with its guaranteed copy count and sample size."""
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("sizes")
    )
    return (
        sources.withColumns(
            {
                "certain": F.floor(sampling_rate).cast("int"),
                "fraction": sampling_rate % 1,
            }
        )
        .withColumn(
            "sizes", F.aggregate("bands", initial_state, _add_sample_size)["sizes"]
        )
        .select("*", F.posexplode("bands").alias("place", "totals"))
        .select(
            *("source", "totals.band", "totals.units", "source_size", "target"),
            *("certain", "fraction", "mean_preference"),
            F.col("sizes")[F.col("place")].alias("sample_size"),
            F.monotonically_increasing_id().alias("stratum"),
        )
    )


def _add_sample_size(acc: Column, band: Column) -> Column:
    """Round a band's expected words to whole documents, carrying the error to shorter bands."""
    band_words = F.greatest(band["words"], F.lit(1))
    target_words = acc["owed"] + band["words"] * _inclusion_probability(
        band["preferred"] / band_words
    )
    mean_size = band["words"] / band["units"]
    rounded_count = F.coalesce(
        F.round(F.try_divide(target_words, mean_size)).cast("long"), F.lit(0)
    )
    return evaluate_once(
        F.greatest(F.lit(0), F.least(band["units"], rounded_count)),
        lambda sample_size: F.struct(
            (target_words - sample_size * mean_size).alias("owed"),
            F.array_append(acc["sizes"], sample_size).alias("sizes"),
        ),
    )


def _rank_within_stratum(units: DataFrame) -> DataFrame:
    """Rank by key in two stages, so each task sorts about sqrt(n) of a stratum's n documents."""
    bucket_keys = ["stratum", "part"]
    running_count = F.sum("count").over(Window.partitionBy("stratum").orderBy("part"))
    offsets = (
        units.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("key", *KEY)
    )
    return units.join(offsets, bucket_keys).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )
