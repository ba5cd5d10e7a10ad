"""Match rows against prioritized rules in which null is a wildcard."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import columns_except, can_broadcast
from millrace.operators.joins import skew_safe_join
from millrace.storage.scratch import materialize


def with_best_matching_rule(
    df: DataFrame,
    rules: DataFrame,
    dimensions: Sequence[str],
    precedence: Sequence[Column],
) -> DataFrame:
    """Add ``rule``, a struct of the matching rule that sorts first by ``precedence``, or null.

    A rule matches if each of its ``dimensions`` is null or equals the row's value. Testing every
    pair would need a nested loop join. Instead, the rules are reduced to one per pattern, and each
    row looks up the few patterns it can match: its own values with any subset replaced by null.
    """
    candidate = F.struct(
        F.struct(*precedence).alias("precedence"),
        F.struct(*columns_except(rules, *dimensions)).alias("rule"),
    )
    pattern = F.struct(*dimensions).alias("_pattern")
    best_rules = rules.groupBy(pattern).agg(F.min(candidate).alias("_best"))
    if can_broadcast(best_rules):
        return _join_by_wildcard_pattern(df, F.broadcast(best_rules), dimensions)
    # The input is read three times: for distinct dimensions, hot key detection and the join.
    df = materialize(df)
    rule_lookup = _join_by_wildcard_pattern(
        df.select(*dimensions).distinct(), best_rules, dimensions
    )
    return skew_safe_join(df, rule_lookup, dimensions, nulls_match=True)


def _join_by_wildcard_pattern(
    df: DataFrame, best_rules: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    dimension_options = [
        (F.col(name), F.lit(None).cast(df.schema[name].dataType).alias(name))
        for name in dimensions
    ]
    patterns = [F.struct(*fields) for fields in product(*dimension_options)]
    matched = df.withColumn("_patterns", F.array(*patterns))
    for index in range(len(patterns)):
        aliased_rules = best_rules.toDF(f"_pattern_{index}", f"_best_{index}")
        matched = matched.join(
            aliased_rules,
            F.get("_patterns", index) == F.col(f"_pattern_{index}"),
            "left",
        )
    best_match = F.least(*(f"_best_{index}" for index in range(len(patterns))))
    return matched.select(*df.columns, best_match["rule"].alias("rule"))
