"""Command-line interface for running one indexer against one store."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import DataFrame

from chainfold.analytics.history import get_holders_at_height, publish_history
from chainfold.ingest import audits
from chainfold.ingest.profiling import profile_layouts
from chainfold.operators.reads import MAX_PUBLIC_PAGE_SIZE
from chainfold.plans.events import LogEvents
from chainfold.plans.materialize import materialize
from chainfold.repair.findings import event_table_findings
from chainfold.repair.layout import EIGHT_TOKEN_FEE, fill_layout
from chainfold.repair.legacy_pools import extract_legacy_calls, merge_legacy_calls
from chainfold.repair.opening_balances import reconcile_deposits, get_state_balances
from chainfold.repair.release import release_quarantine
from chainfold.repair.replay import replay
from chainfold.rules import NotConfigured
from chainfold.service import DEFAULT_BATCH_BYTES, Service, Settings
from chainfold.session import build_session
from chainfold.sources.export import STORED_EVENT_TABLES
from chainfold.storage.database import DatabaseTable
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import (
    DEFAULT_BUCKET_BLOCKS,
    QUARANTINE,
    RAW_LOGS,
    REGISTRY,
)
from chainfold.streaming.changes import publish_changed_views
from chainfold.streaming.frames import stream_frames
from chainfold.streaming.subscriptions import Subscription
from chainfold.views import VIEWS


def _adopt(service: Service, arguments: argparse.Namespace) -> None:
    """Bootstrap a store from a previous indexer's tables and backfill missing events."""
    service.source.copy_into(service.store, RAW_LOGS, REGISTRY, *STORED_EVENT_TABLES)
    _replay(service, arguments)


def _index(service: Service, _: argparse.Namespace) -> None:
    """Index all outputs that are not stored yet, including late-arriving ones."""
    print(service.indexer.index(service.source.node()))


def _poll(service: Service, _: argparse.Namespace) -> None:
    """Repair recent rows, index new outputs after the cursors and report health."""
    service.start()
    print(service.poll())
    _show(service.status("polled"))


def _stream(service: Service, arguments: argparse.Namespace) -> None:
    """Index output files as they arrive and, if --target is set, refresh the views there."""
    subscriptions = {}
    for name in (arguments.only or VIEWS) if arguments.target else ():
        with suppress(NotConfigured):
            subscriptions[name] = service.subscribe(
                name, f"{arguments.target}/_kept/{name}"
            )

    def publish_views() -> None:
        if subscriptions:
            publish_changed_views(
                subscriptions,
                Results(service.spark, arguments.target),
                service.indexer.now(),
            )

    service.stream(arguments.every, publish_views).awaitTermination()


def _stream_frames(service: Service, arguments: argparse.Namespace) -> None:
    """Ingest files of pushed frames as they arrive."""
    frames_df = service.source.stream(
        "pushed_frames", maxBytesPerTrigger=arguments.batch_bytes
    )
    checkpoint_dir = f"{service.settings.store}/_progress/frames"
    stream_frames(
        frames_df, service.indexer, checkpoint_dir, arguments.every
    ).awaitTermination()


def _reload(service: Service, arguments: argparse.Namespace) -> None:
    """Sync the store with --rules, or with new_rules if given. Running indexers pick up the change."""
    _show(service.reload(arguments.new_rules).filter("rows_added + rows_changed > 0"))


def _replay(service: Service, _: argparse.Namespace) -> None:
    """Replay stored raw logs and insert the events missing from the event tables."""
    with Scratch(service.spark) as scratch:
        print(replay(service.store, service.indexer.rules, scratch).counts)


def _release(service: Service, _: argparse.Namespace) -> None:
    """Move quarantined logs that pass the current rules into their event tables."""
    with Scratch(service.spark) as scratch:
        outcomes_df = release_quarantine(service.store, service.indexer.rules, scratch)
        _show(outcomes_df.groupBy("outcome", "event_table").count())


def _fill_fees(service: Service, _: argparse.Namespace) -> None:
    """Backfill fee rows with the eight-token layout that older rules left empty."""
    with Scratch(service.spark) as scratch:
        result = fill_layout(
            service.store, service.store.read(RAW_LOGS), EIGHT_TOKEN_FEE, scratch
        )
    print(
        f"rows to fill: {result.candidates_before} before, {result.candidates_after} after"
    )


def _backfill_pools(service: Service, _: argparse.Namespace) -> None:
    """Backfill events from contract calls for legacy pools that emitted no logs."""
    node = service.source.node()
    calls = extract_legacy_calls(node.outputs, node.transactions)
    with Scratch(service.spark) as scratch:
        _show(merge_legacy_calls(service.indexer, calls, scratch))


def _add_opening_balances(service: Service, arguments: argparse.Namespace) -> None:
    """Add opening deposits for bridged funds that appear only in the bridge's contract state."""
    indexer = service.indexer
    read_table = service.source.table
    bridge = indexer.rules.address_of("bridge")
    seeds = arguments.seeds
    balances_df = get_state_balances(
        read_table("transaction_pool"), read_table("state_entries"), bridge, seeds
    )
    _show(
        reconcile_deposits(service.store, balances_df, bridge, indexer.now()).examined
    )


def _audit(service: Service, arguments: argparse.Namespace) -> None:
    """Publish reports on logs missed by the cursors and on rule coverage."""
    node = service.source.node()
    rules = service.indexer.rules
    raw_logs_df = service.store.read(RAW_LOGS)
    registry_df = service.store.read(REGISTRY)
    result_store = Results(service.spark, arguments.target)
    missed_df = audits.missed_logs(
        node.outputs, node.transactions, raw_logs_df, rules, registry_df
    )
    result_store.publish("missed_logs", missed_df)
    with Scratch(service.spark) as scratch:
        result_store.publish(
            "coverage",
            audits.compute_coverage(raw_logs_df, rules, registry_df, scratch),
        )


def _verify(service: Service, arguments: argparse.Namespace) -> None:
    """Compare the given event tables with their decoded raw logs and publish the discrepancies."""
    store = service.store
    rules = service.indexer.rules
    decoded_events = LogEvents(
        store.read(RAW_LOGS), rules, lambda: store.read(REGISTRY)
    )
    stored_tables = {table: store.read(table) for table in arguments.tables}
    findings_df = event_table_findings(
        replace(service.catalog(), source=decoded_events), stored_tables
    )
    published_df = Results(service.spark, arguments.target).publish(
        "findings", findings_df
    )
    _show(published_df.groupBy("event_table", "finding").count())


def _materialize(service: Service, arguments: argparse.Namespace) -> None:
    """Publish built-in views as tables."""
    _show(
        materialize(
            service.catalog(), Results(service.spark, arguments.target), arguments.only
        )
    )


def _publish(service: Service, arguments: argparse.Namespace) -> None:
    """Write a table's log-derived events to a relational database."""
    events_df = service.catalog().events(arguments.table).drop("event_table")
    recent_df = events_df.filter(
        f"event_hash IS NOT NULL AND block_height >= {arguments.from_height}"
    )
    DatabaseTable(
        service.spark, arguments.url, arguments.table, events_df.schema
    ).deliver(recent_df)


def _subscribe(service: Service, arguments: argparse.Namespace) -> None:
    """Deliver the rows of an event table after a cursor to a subscriber's outbox."""
    subscription = Subscription(service.spark, arguments.target, arguments.after)
    subscription.follow_table(
        service.store, arguments.table, arguments.every
    ).awaitTermination()
    print(f"delivered up to id {subscription.cursor}")


def _watch(service: Service, arguments: argparse.Namespace) -> None:
    """Keep any view up to date and deliver its inserted, updated and deleted rows."""
    subscription = service.subscribe(arguments.view, arguments.target, arguments.key)
    subscription.follow(arguments.every, service.settings.clock).awaitTermination()
    print(f"delivered {subscription.delivered} changes in {subscription.steps} steps")


def _show_row(service: Service, arguments: argparse.Namespace) -> None:
    """Show a stored row by its id."""
    _show(service.row(arguments.table, arguments.id))


def _profile(service: Service, arguments: argparse.Namespace) -> None:
    """Publish a profile of each contract's log types, layouts and fields, flagging unmapped ones."""
    raw_logs_df = service.store.read(RAW_LOGS)
    registry_df = service.store.read(REGISTRY)
    layouts_df = profile_layouts(raw_logs_df, service.indexer.rules, registry_df)
    Results(service.spark, arguments.target).publish("log_layouts", layouts_df)


def _publish_history(service: Service, arguments: argparse.Namespace) -> None:
    """Publish every token balance with the block height range in which it was valid."""
    transfers_df = service.catalog().events("token_transfer")
    publish_history(transfers_df, Results(service.spark, arguments.target))


def _show_holders(service: Service, arguments: argparse.Namespace) -> None:
    """Show token holders as of the end of a block, read from the published history."""
    _show(
        get_holders_at_height(
            Results(service.spark, arguments.target), arguments.height
        )
    )


def _sql(service: Service, arguments: argparse.Namespace) -> None:
    """Show the first rows of a Spark SQL query over tables and views."""
    _show(service.sql(arguments.query))


def _compact(service: Service, arguments: argparse.Namespace) -> None:
    """Compact small files and list the superseded folders."""
    store = service.store
    for table in store.filled([RAW_LOGS, REGISTRY, QUARANTINE, *store.event_tables]):
        store.compact(table, arguments.from_height)
    print("\n".join(store.superseded_folders()))


_EVERY_ARG = {
    "--every": {"help": 'such as "5 seconds"; without it, stop when caught up'}
}
_TARGET_ARG = {"target": {"help": "the folder to publish in"}}
_ONLY_ARG = {
    "--only": {
        "nargs": "+",
        "choices": VIEWS,
        "metavar": "VIEW",
        "help": "default: all",
    }
}
_FROM_HEIGHT_ARG = {"--from-height": {"type": int, "default": 0}}
_AFTER_ARG = {"--after": {"type": int, "default": 0, "help": "the first cursor"}}
_COMMANDS = {
    "adopt": (_adopt, {}),
    "index": (_index, {}),
    "poll": (_poll, {}),
    "stream": (_stream, {**_EVERY_ARG, "--target": _TARGET_ARG["target"], **_ONLY_ARG}),
    "stream-frames": (_stream_frames, _EVERY_ARG),
    "reload": (_reload, {"new_rules": {"nargs": "?"}}),
    "replay": (_replay, {}),
    "release": (_release, {}),
    "fill-fees": (_fill_fees, {}),
    "backfill-pools": (_backfill_pools, {}),
    "open-balances": (
        _add_opening_balances,
        {"seeds": {"nargs": "*", "help": "non-signing accounts"}},
    ),
    "audit": (_audit, _TARGET_ARG),
    "verify": (_verify, {**_TARGET_ARG, "tables": {"nargs": "+"}}),
    "materialize": (_materialize, {**_TARGET_ARG, **_ONLY_ARG}),
    "publish": (
        _publish,
        {"table": {}, "url": {"help": "a JDBC address"}, **_FROM_HEIGHT_ARG},
    ),
    "subscribe": (_subscribe, {"table": {}, **_TARGET_ARG, **_EVERY_ARG, **_AFTER_ARG}),
    "watch": (
        _watch,
        {
            "view": {},
            **_TARGET_ARG,
            **_EVERY_ARG,
            "--key": {"nargs": "+", "default": ()},
        },
    ),
    "row": (_show_row, {"table": {}, "id": {"type": int}}),
    "profile": (_profile, _TARGET_ARG),
    "history": (_publish_history, _TARGET_ARG),
    "holders": (_show_holders, {**_TARGET_ARG, "height": {"type": int}}),
    "sql": (_sql, {"query": {}}),
    "compact": (_compact, _FROM_HEIGHT_ARG),
}


def _show(df: DataFrame) -> None:
    df.show(MAX_PUBLIC_PAGE_SIZE, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chainfold", description="Index smart-contract logs."
    )
    add_option = parser.add_argument
    add_option(
        "--source", required=True, help="the folder of the node's exported tables"
    )
    add_option("--store", required=True, help="the folder of the indexer's tables")
    add_option(
        "--rules",
        required=True,
        help="a .parquet table or a folder of *_mappings.yaml files",
    )
    add_option("--views", help="a folder of *_views.yaml files")
    add_option(
        "--look-back", type=int, default=0, help="recent blocks to repair before a poll"
    )
    add_option(
        "--clock",
        type=datetime.fromisoformat,
        help="a fixed time in place of the current one",
    )
    add_option(
        "--nft-since", type=datetime.fromisoformat, help="hide older NFT collections"
    )
    add_option(
        "--bucket-blocks",
        type=int,
        default=DEFAULT_BUCKET_BLOCKS,
        help="heights per partition",
    )
    add_option(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="of files per stream batch",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_specs) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, kwargs in arg_specs.items():
            subparser.add_argument(arg_name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chainfold").setLevel(logging.INFO)
    settings = Settings(
        **{field.name: getattr(arguments, field.name) for field in fields(Settings)}
    )
    arguments.run(Service(build_session(), settings), arguments)
