"""Jobs that index a node's outputs and inspect individual indexing steps."""

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.text import EVENT_HASH
from chainfold.ingest import audits, inspection
from chainfold.ingest.appending import quarantine
from chainfold.ingest.cursors import poll_progress
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.discovery import (
    discover,
    extend_registry,
    find_new_contracts,
    register_contracts,
)
from chainfold.ingest.enrich import explode_output_logs, resolve_heights, resolve_times
from chainfold.ingest.events import (
    FROM_START,
    prepare_stored_logs,
    with_event_ids,
    with_output_logs,
)
from chainfold.ingest.indexer import Indexer
from chainfold.ingest.profiling import profile_layouts
from chainfold.jobs.setting import (
    AS_OF,
    CLOCK,
    NFT_SINCE,
    bucket_blocks,
    catalog,
    init_store,
    resolve_output_dir,
)
from chainfold.plans.events import LogEvents
from chainfold.plans.user_views import describe_relations
from chainfold.repair.replay import replay
from chainfold.service import Service, Settings
from chainfold.session import clone_session
from chainfold.sources.export import STORED_EVENT_TABLES, Export
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY
from chainfold.streaming.followers import TableFollower
from chainfold.streaming.frames import stream_frames
from chainfold.views.pools import pool_liquidity

LOOK_BACK_BLOCKS = 5000
DESCRIBED_VIEWS = (
    "ingest_health",
    "contract_types",
    "token_current_paused",
    "nft_current_paused",
)


def start_service(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Start the indexer on the stored tables and return its health before and after one poll."""
    service = _create_service(spark, folder, target, LOOK_BACK_BLOCKS)
    service.source.copy_into(service.store, RAW_LOGS, REGISTRY, *STORED_EVENT_TABLES)
    service.start()
    initial_status = service.status("started")
    service.poll()
    return initial_status.union(service.status("polled"))


def describe_catalog(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay the stored logs, start the service and describe its SQL tables and selected views."""
    service = _create_service(spark, folder, target, look_back=0)
    export = service.source
    rules = service.indexer.rules
    export.copy_into(service.store, RAW_LOGS, REGISTRY)
    with Scratch(service.spark) as scratch:
        replay(service.store, rules, scratch, raw_logs=export.table(RAW_LOGS))
    service.start()
    return describe_relations(service.spark, rules.tables, DESCRIBED_VIEWS)


def follow_event_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replay stored logs, ingest frames and index outputs; return the rows fetched after each step.

    The tables are registered for SQL access once, while they are still empty.
    """
    service = _create_service(spark, folder, target, look_back=0)
    export = service.source
    store = service.store
    indexer = service.indexer
    export.copy_into(store, RAW_LOGS, REGISTRY)
    service.start()
    follower = TableFollower(service.spark, store.root / "_follower")
    tables = indexer.rules.tables
    with closing(service), Scratch(service.spark) as scratch:
        replay(store, indexer.rules, scratch, raw_logs=export.table(RAW_LOGS))
        follower.fetch(tables)
        frames = export.stream("pushed_frames")
        stream_frames(
            frames, indexer, store.root / "_progress/frames"
        ).awaitTermination()
        follower.fetch(tables)
        indexer.index(export.node())
        follower.fetch(tables)
    leading_columns = ("event_table", "indexer_log_hash", "fetch_no AS stage")
    remaining_columns = "* EXCEPT (event_table, indexer_log_hash, fetch_no)"
    return follower.envelopes().selectExpr(*leading_columns, remaining_columns)


def index_outputs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Index all outputs into empty log and event tables and return each raw log with its outcome."""
    export = Export(spark, folder)
    rules = export.rules
    store = init_store(export, REGISTRY, target=target)
    Indexer(store, rules, CLOCK).index(export.node())
    return audits.get_log_outcomes(store, rules).selectExpr(
        "contract_id",
        f"{EVENT_HASH} AS event_hash",
        "block_height",
        "tx_hash",
        "output_id",
        "ts",
        "log",
        "event_table",
        "outcome",
    )


def resume_indexing(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Resume indexing from the stored logs and report the logs read and added per contract."""
    export = Export(spark, folder)
    rules, node = export.rules, export.node()
    store = init_store(export, RAW_LOGS, REGISTRY, target=target)
    logs_before = store.read(RAW_LOGS)
    Indexer(store, rules, CLOCK).poll(node)
    return poll_progress(
        node.outputs, rules, store.read(REGISTRY), logs_before, store.read(RAW_LOGS)
    )


def refresh_pool_reserves(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish each pool's reserves, computed from the stored logs and the node's unindexed logs."""
    export = Export(spark, folder)
    rules = export.rules
    registry = export.table(REGISTRY)
    outputs = export.table("contract_outputs")
    transactions = export.table("transaction_pool")
    result_store = Results(spark, resolve_output_dir(spark, target))
    with Scratch(spark) as scratch:
        extended_registry = scratch.stage(
            extend_registry(registry, find_new_contracts(outputs, rules, registry))
        )
        logs = with_output_logs(
            export.spread(RAW_LOGS), outputs, transactions, rules, extended_registry
        )
        current_catalog = replace(
            catalog(spark, folder),
            source=LogEvents(logs, rules, lambda: extended_registry),
        )
        return result_store.publish("pool_reserves", pool_liquidity(current_catalog))


def discover_contracts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Register the contracts discovered in any output and return the updated registry."""
    export = Export(spark, folder)
    rules = export.rules
    store = init_store(export, REGISTRY, target=target)
    last_id = store.last_id(REGISTRY)
    with Scratch(spark) as scratch:
        new_contracts = discover(
            store, rules, export.table("contract_outputs"), scratch
        )
        register_contracts(store, new_contracts, CLOCK)
    return store.read(REGISTRY).selectExpr(
        "contract_id",
        "discover_event AS contract_type",
        "block_height",
        "discovered_at",
        f"id > {last_id} AS is_new",
    )


def enrich_output_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each output log with its transaction, height and timestamp, and their provenance."""
    node = Export(spark, folder).node()
    logs = resolve_heights(
        explode_output_logs(node.outputs).distinct(), node.transactions
    )
    return resolve_times(logs, node, CLOCK).selectExpr(
        "output_id",
        "result_pos",
        "log_pos",
        "output_height",
        "contract_id",
        "log",
        "tx_hash",
        "block_height",
        "height_source",
        "ts",
        "time_source",
    )


def decode_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text that each JSON rule path extracts from each output log, before casting."""
    export = Export(spark, folder)
    outputs = export.table("contract_outputs")
    return inspection.extract_json_values(outputs, export.rules, export.table(REGISTRY))


def decode_delimited_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed value of each column of each delimited output log."""
    export = Export(spark, folder)
    outputs = export.table("contract_outputs")
    return inspection.extract_delimited_values(
        outputs, export.rules, export.table(REGISTRY)
    )


def quarantine_bad_logs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine the stored logs that fail to decode and return the quarantine table."""
    export = Export(spark, folder)
    rejected_logs = audits.find_rejected_logs(
        export.spread(RAW_LOGS), export.rules, export.table(REGISTRY)
    )
    store = init_store(export, target=target)
    quarantine(store, rejected_logs)
    return store.read(QUARANTINE).drop("block_height", "tx_hash")


def assign_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential event IDs per table, starting at 1, in log arrival order."""
    export = Export(spark, folder)
    logs = prepare_stored_logs(
        export.spread(RAW_LOGS), export.rules, export.table(REGISTRY)
    )
    events = Decoder(export.rules).events(logs.filter(FROM_START))
    return with_event_ids(events.selectExpr("log_id", "event_table"), Scratch(spark))


def ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report indexing progress and stored data volume."""
    return audits.compute_health(Export(spark, folder).table(RAW_LOGS), AS_OF)


def audit_missed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the logs that a restart from the height cursors would miss."""
    export = Export(spark, folder)
    outputs = export.table("contract_outputs")
    transactions = export.table("transaction_pool")
    raw_logs = export.table(RAW_LOGS)
    registry = export.table(REGISTRY)
    return audits.missed_logs(outputs, transactions, raw_logs, export.rules, registry)


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many stored logs decode, and why the rest do not, per contract and event table."""
    export = Export(spark, folder)
    raw_logs = export.spread(RAW_LOGS)
    registry = export.table(REGISTRY)
    return audits.compute_coverage(raw_logs, export.rules, registry, Scratch(spark))


def profile_log_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each contract's log types, layouts and fields, with height ranges and rule coverage."""
    export = Export(spark, folder)
    return profile_layouts(
        export.spread(RAW_LOGS), export.rules, export.table(REGISTRY)
    )


def _create_service(
    spark: SparkSession, folder: str, target: str | None, look_back: int
) -> Service:
    """Create a service in a cloned session so that its views do not overwrite the caller's."""
    settings = Settings(
        source=folder,
        store=resolve_output_dir(spark, target),
        rules=f"{folder}/event_mappings.parquet",
        look_back=look_back,
        clock=CLOCK,
        nft_since=NFT_SINCE,
        bucket_blocks=bucket_blocks(Export(spark, folder)),
    )
    return Service(clone_session(spark), settings)
