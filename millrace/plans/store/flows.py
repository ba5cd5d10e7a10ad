"""Recurring jobs that load the key-value stores."""

from collections.abc import Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from millrace.keyvalue.dynamodb import DynamoDbStore
from millrace.keyvalue.folder_store import folder_store_for
from millrace.keyvalue.loader import StoreLoader
from millrace.keyvalue.store import KeyValueStore
from millrace.plans.changes.flows import open_configured_history, prepare_balances
from millrace.plans.runner import Environment, Job
from millrace.plans.store.loads import ITEM_ATTRIBUTES, apply_new_loads
from millrace.plans.store.serving import DOCUMENT_ATTRIBUTES, sync_store
from millrace.run import JobReport
from millrace.storage.warehouse import ConsumerCheckpoint


def _store(env: Environment, name: str, source_df: DataFrame) -> KeyValueStore:
    """Return the DynamoDB store configured for ``name`` in ``stores``, else a file-based store."""
    table_name = env.settings.get("stores", {}).get(name)
    if table_name is None:
        return folder_store_for(source_df, env.warehouse.root / f"{name}_store")
    return DynamoDbStore(table_name, partial(import_module("boto3").client, "dynamodb"))


def _open_loader_and_progress(
    env: Environment, name: str, source_df: DataFrame, attributes: Sequence[str]
) -> tuple[StoreLoader, ConsumerCheckpoint]:
    rejects_table = env.warehouse.table(f"{name}_rejects")
    loader = StoreLoader(_store(env, name, source_df), attributes, rejects_table)
    checkpoint = env.warehouse.progress(f"{name}_store")
    if env.restart:
        checkpoint.reset()
        loader.truncate()
    return loader, checkpoint


def _load_requests(env: Environment) -> JobReport:
    requests = env.read("store_requests")
    return apply_new_loads(
        requests, *_open_loader_and_progress(env, "requests", requests, ITEM_ATTRIBUTES)
    )


def _sync_offers(env: Environment) -> JobReport:
    source = open_configured_history(env)
    outbox = env.warehouse.table("offers_outbox")
    loader, checkpoint = _open_loader_and_progress(
        env, "offers", source.changelog, DOCUMENT_ATTRIBUTES
    )
    return sync_store(
        source, loader, checkpoint, outbox, prepare_balances(env, "offers", source)
    )


STORE_JOBS = {"requests": Job(_load_requests), "offers": Job(_sync_offers)}
