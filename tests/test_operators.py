"""Tests for generic operators against plain Python on small inputs, including edge cases."""

import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.frames import create_small_frame
from millrace.operators import changes, graph, running
from millrace.operators.clean import remove_column_whitespace
from millrace.operators.dedup import earliest_per_key, latest_per_key, top_n_per_group
from millrace.operators.filters import apply_filter_spec
from millrace.operators.joins import (
    skew_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from millrace.operators.merge import upsert
from tests.support import row_multiset

KEY_VALUE_SCHEMA = "k int, v int"
key_value_pairs = st.lists(
    st.tuples(*[st.sampled_from([None, 1, 2, 3])] * 2), max_size=25
)
few_examples = hypothesis_settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def test_whitespace_removal_only_affects_selected_string_columns(spark):
    df = create_small_frame(spark, [("a b", " c ", 1)], "x string, y string, n int")
    assert row_multiset(remove_column_whitespace(df, ["x", "n"])) == row_multiset(
        [("ab", " c ", 1)]
    )
    assert row_multiset(remove_column_whitespace(df, [])) == row_multiset(
        [("ab", "c", 1)]
    )


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        ({"filters": {}}, "version"),
        ({"version": "1.0.0"}, "filters"),
        (
            {"version": "1.0.0", "filters": {"like": {"k": 1}}},
            "unknown filter operators",
        ),
        ({"version": "1.0.0", "filters": {"eq": {"other": 1}}}, "missing columns"),
        ({"version": "1.0.0", "filters": {"isin": {"k": "12"}}}, "list of values"),
        ({"version": "1.0.0", "filters": {"gt": {"k": [1]}}}, "single value"),
        ({"version": "1.0.0", "filters": {"gt": ["k"]}}, "value for each column"),
    ],
)
def test_invalid_filter_spec_is_rejected(spark, spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        apply_filter_spec(create_small_frame(spark, [], KEY_VALUE_SCHEMA), spec)


def test_filter_spec_with_empty_operands_keeps_all_rows(spark):
    df = create_small_frame(spark, [(None, 1)], KEY_VALUE_SCHEMA)
    spec = {"version": "1.0.0", "filters": {"isin": {}, "notin": {"k": []}}}
    assert row_multiset(apply_filter_spec(df, spec)) == row_multiset(df)


def test_dedup_groups_null_keys_and_sorts_nulls_first(spark):
    df = create_small_frame(
        spark,
        [(None, 1), (None, 2), (1, None), (1, 0), (1, 0), (2, None)],
        KEY_VALUE_SCHEMA,
    )
    assert row_multiset(latest_per_key(df, ["k"], ["v"])) == row_multiset(
        [(None, 2), (1, 0), (2, None)]
    )
    assert row_multiset(earliest_per_key(df, ["k"], ["v"])) == row_multiset(
        [(None, 1), (1, None), (2, None)]
    )
    with pytest.raises(ValueError, match="order"):
        latest_per_key(df, ["k"], [])


def test_top_n_per_group_includes_total_group_size(spark):
    df = create_small_frame(
        spark, [(None, v) for v in (5, 3, 9, 4)] + [(1, 7)], KEY_VALUE_SCHEMA
    )
    actual = (
        top_n_per_group(df, ["k"], ["v"], 2)
        .select("k", "leaders.v", "group_rows")
        .collect()
    )
    assert {row.k: (row.v, row.group_rows) for row in actual} == {
        None: ([3, 4], 4),
        1: ([7], 1),
    }


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_safe_join_does_not_drop_or_duplicate_hot_key_rows(
    spark, either_size, nulls_match
):
    left = (
        [(1, 0)] * 20 + [(None, n) for n in range(9)] + [(2, 0), (3, 0)] + [(4, 0)] * 9
    )
    right = [(1, 10), (1, 11), (2, 20), (None, 30), (5, 50)]

    def get_matches(key):
        return [w for k, w in right if k == key and (nulls_match or key is not None)]

    expected = {
        "inner": [(k, v, w) for k, v in left for w in get_matches(k)],
        "left": [(k, v, w) for k, v in left for w in get_matches(k) or [None]],
        "left_semi": [(k, v) for k, v in left if get_matches(k)],
        "left_anti": [(k, v) for k, v in left if not get_matches(k)],
    }
    input_dfs = create_small_frame(spark, left, KEY_VALUE_SCHEMA), create_small_frame(
        spark, right, "k int, w int"
    )
    for how, rows in expected.items():
        assert row_multiset(
            skew_safe_join(*input_dfs, ["k"], how, nulls_match)
        ) == row_multiset(rows), how


def test_skew_safe_join_rejects_mismatched_key_types_and_full_joins(spark):
    int_df = create_small_frame(spark, [], "k int")
    long_df = create_small_frame(spark, [], "k bigint")
    with pytest.raises(ValueError, match="same types"):
        skew_safe_join(int_df, long_df, ["k"])
    with pytest.raises(ValueError, match="cannot be split"):
        skew_safe_join(int_df, int_df, ["k"], "full")


def test_map_comparison_ignores_entry_order(spark):
    old_df = spark.sql(
        "SELECT * FROM VALUES (map('a', 1, 'b', 2)), (map('c', 3)) AS t(m)"
    )
    new_df = spark.sql("SELECT * FROM VALUES (map('b', 2, 'a', 1)) AS t(m)")
    assert [row.m for row in null_safe_semi_join(old_df, new_df, ["m"]).collect()] == [
        {"a": 1, "b": 2}
    ]
    assert [row.m for row in null_safe_anti_join(old_df, new_df, ["m"]).collect()] == [
        {"c": 3}
    ]
    assert list(map(tuple, changes.compute_deltas(old_df, new_df).collect())) == [
        ({"c": 3}, -1)
    ]


@few_examples
@given(old=key_value_pairs, new=key_value_pairs)
def test_changes_match_multiset_difference_of_old_and_new_rows(spark, old, new):
    deltas_df = changes.compute_deltas(
        create_small_frame(spark, old, KEY_VALUE_SCHEMA),
        create_small_frame(spark, new, KEY_VALUE_SCHEMA),
    )
    actual = changes.deltas_to_changes(deltas_df).collect()
    assert row_multiset(
        [row[1:] for row in actual if row.change_type == "INSERT"]
    ) == row_multiset(new) - row_multiset(old)
    assert row_multiset(
        [row[1:] for row in actual if row.change_type == "DELETE"]
    ) == row_multiset(old) - row_multiset(new)


def test_repeat_rows_emits_requested_number_of_copies(spark, either_size):
    counts = {1: 1, 2: 3, 3: 4, 4: 6, 5: 100, 6: 0, 7: -2, 8: None}
    repeated_df = changes.repeat_rows(
        create_small_frame(spark, counts.items(), "k int, n long"), "n"
    )
    assert row_multiset(repeated_df) == {(1,): 1, (2,): 3, (3,): 4, (4,): 6, (5,): 100}


def test_get_upserts_excludes_deletes_and_all_matching_inserts(spark):
    rows = [
        *[("INSERT", None, 2), ("INSERT", None, 3), ("DELETE", None, 1)],
        *[("INSERT", 1, 2), ("INSERT", 1, 2), ("DELETE", 2, 1)],
    ]
    no_metadata_df = create_small_frame(
        spark, rows, "change_type string, k int, audit int"
    )
    changelog_df = no_metadata_df.withColumns(
        {"_change_ordinal": F.lit(0), "_commit_snapshot_id": F.lit(1)}
    )
    assert row_multiset(changes.get_upserts(changelog_df, ignore=["audit"])) == {
        (1, 2): 2
    }
    with pytest.raises(ValueError, match="commit_snapshot_id"):
        changes.get_upserts(no_metadata_df)


def test_incremental_filter_uses_inclusive_lower_bound_truncated_to_seconds(spark):
    lower_bound = datetime(2025, 6, 1, 10)
    timestamps = [lower_bound, datetime(2025, 6, 1, 9, 59, 59, 999_999), None]
    df = create_small_frame(spark, zip(timestamps), "t timestamp_ntz")
    watermark = datetime(2025, 6, 1, 12, 0, 0, 900_000)
    assert row_multiset(
        changes.filter_incremental_rows(df, "t", watermark, "2 hours")
    ) == row_multiset([(lower_bound,)])
    assert row_multiset(
        changes.filter_incremental_rows(df, "t", None, "2 hours")
    ) == row_multiset(df)
    with pytest.raises(ValueError, match="missing columns"):
        changes.filter_incremental_rows(df, "other", None)
    with pytest.raises(ValueError, match="unit of time"):
        changes.filter_incremental_rows(df, "t", None, "2h")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, either_size):
    target_df = create_small_frame(
        spark, [(1, 5), (2, 5), (3, 5), (None, 5)], KEY_VALUE_SCHEMA
    )
    batch_df = create_small_frame(
        spark, [(1, None), (2, 9), (4, 1), (None, 6)], KEY_VALUE_SCHEMA
    )
    merged_df = upsert(target_df, batch_df, ["k"])
    assert row_multiset(merged_df) == row_multiset(
        [(1, None), (2, 9), (3, 5), (4, 1), (None, 6)]
    )
    assert row_multiset(upsert(merged_df, batch_df, ["k"])) == row_multiset(merged_df)
    latest_df = upsert(target_df, batch_df, ["k"], newest_by=["v"])
    assert row_multiset(latest_df) == row_multiset(
        [(1, 5), (2, 9), (3, 5), (4, 1), (None, 6)]
    )


@pytest.mark.parametrize("newest_by", [[], ["v"]])
def test_upsert_preserves_unmatched_duplicate_and_null_keys(
    spark, either_size, newest_by
):
    unmatched_rows = [(-1, 1), (-1, 2), (None, 3), (None, 3), (None, 4)]
    target_df, batch_df = (
        create_small_frame(spark, rows, KEY_VALUE_SCHEMA)
        for rows in ([*unmatched_rows, (1, 1)], [(1, 2)])
    )
    assert row_multiset(upsert(target_df, batch_df, ["k"], newest_by)) == row_multiset(
        [*unmatched_rows, (1, 2)]
    )


def test_isnull_filter_set_to_false_keeps_non_null_rows(spark):
    df = create_small_frame(spark, [(1, 1), (None, 2)], KEY_VALUE_SCHEMA)

    def apply_isnull(operand):
        return apply_filter_spec(
            df, {"version": "1.0.0", "filters": {"isnull": operand}}
        )

    assert row_multiset(apply_isnull({"k": False})) == row_multiset([(1, 1)])
    assert (
        row_multiset(apply_isnull({"k": True}))
        == row_multiset(apply_isnull(["k"]))
        == row_multiset([(None, 2)])
    )
    with pytest.raises(ValueError, match="true or false"):
        apply_isnull({"k": "no"})


def test_running_aggregates_match_python_reference(spark, either_size):
    rng = random.Random(3)
    keys = [*[1] * 60, *[None] * 30, 2, 2, 3]
    rows = [
        (key, order, rng.choice([None, *range(50)])) for order, key in enumerate(keys)
    ]
    expected = []
    for key, order, value in rows:
        preceding = [(v,) for k, o, v in rows if k == key and o < order]
        following = [v for k, o, v in rows if k == key and o > order and v is not None]
        aggregates = (min(following), sum(following)) if following else (None, None)
        expected.append(
            (key, order, value, preceding[-1] if preceding else None, *aggregates)
        )
    result_df = running.with_running_aggregates(
        create_small_frame(
            spark, rng.sample(rows * 2, 2 * len(rows)), "k int, o int, v int"
        ),
        ["k"],
        ["o"],
        previous=running.previous_row("v"),
        least=running.min_following("v"),
        total=running.sum_following("v"),
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark, either_size):
    chain = [(node, node - 1) for node in range(70)]
    star = [(node, 100) for node in range(101, 120)] + [(100, None)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201), (205, 204)]
    roots_df = graph.find_roots(
        create_small_frame(spark, chain + star + cycles, "node int, parent int")
    )
    assert row_multiset(roots_df) == row_multiset(
        [(node, 0, node) for node, _ in chain]
        + [(node, 100, int(node > 100)) for node, _ in star]
        + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, either_size):
    chain = random.Random(4).sample(range(80), 80)
    node_tokens = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    node_tokens += [(node, -1) for node in range(100, 130)] * 2 + [(500, -2)]
    edges_df = graph.link_by_shared_token(
        create_small_frame(spark, node_tokens, "node int, token int")
    )
    expected = [(node, 0) for node in range(1, 80)] + [
        (node, 100) for node in range(101, 130)
    ]
    assert row_multiset(graph.connected_components(edges_df)) == Counter(expected)
