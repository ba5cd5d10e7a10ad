"""Operators for upserting a batch into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.predicates import is_true
from millrace.operators.dedup import SortOrder, latest_per_key
from millrace.operators.joins import join_one_to_one

_INCOMING = "_incoming"


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    newest_by: SortOrder = (),
    removed: str | None = None,
) -> DataFrame:
    """Replace the rows of ``target`` whose key is in ``batch``, and insert the rest of the batch.

    The batch must have one row per key (nulls compare equal) and is read more than once. Unmatched
    target rows are kept as is, including duplicates. With ``newest_by``, a matched target row is
    kept if it is newer by those columns. Columns missing from either side are filled with null.
    Nothing is deleted unless ``removed`` names a boolean batch column that flags keys to delete.
    """
    unmatched_target = join_one_to_one(target, batch.select(*keys), keys, "left_anti")
    resolved = (
        _resolve_key_conflicts(target, batch, keys, newest_by).drop(_INCOMING)
        if newest_by
        else batch
    )
    return unmatched_target.unionByName(
        drop_deleted_rows(resolved, removed), allowMissingColumns=True
    )


def filter_upsert_candidates(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], newest_by: SortOrder
) -> DataFrame:
    """Drop batch rows that are older, by ``newest_by``, than a target row with the same key."""
    if not newest_by:
        return batch
    return (
        _resolve_key_conflicts(target, batch, keys, newest_by)
        .filter(_INCOMING)
        .select(batch.columns)
    )


def drop_deleted_rows(batch: DataFrame, removed: str | None) -> DataFrame:
    """Drop the rows flagged by the ``removed`` column, then drop the column itself."""
    return batch.filter(~is_true(F.col(removed))).drop(removed) if removed else batch


def _resolve_key_conflicts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    matched_target = join_one_to_one(target, batch.select(*keys), keys, "left_semi")
    candidates = matched_target.unionByName(
        batch.withColumn(_INCOMING, F.lit(True)), allowMissingColumns=True
    )
    return latest_per_key(candidates, keys, [*order_by, _INCOMING])


def label_merge_outcome(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], outcome_column: str
) -> DataFrame:
    """Label each batch row 'updated' if its key exists in the target, otherwise 'inserted'."""
    existing_keys = target.select(*keys, F.lit("updated").alias(outcome_column))
    return join_one_to_one(batch, existing_keys, keys).fillna(
        {outcome_column: "inserted"}
    )
