"""Tests that incrementally maintained views match their batch equivalents."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from chainfold.functions.sql import to_ddl
from chainfold.plans.catalog import ROLLUP_VIEWS, SUMMARY_VIEWS, catalog_from_store
from chainfold.plans.user_views import InvalidView
from chainfold.sources.export import Export
from chainfold.storage.results import Results
from chainfold.storage.store import RAW_LOGS
from chainfold.storage.tiers import TieredTable
from chainfold.streaming import upkeep
from chainfold.streaming.changes import ViewSubscription
from chainfold.views import VIEWS
from tests.builders import FIXED_NOW, make_df, make_raw_log, collect_sorted

HUGE_AMOUNT = Decimal(9 * 10**31)
STAKE_KEY = ["project_id", "account", "asset"]


@pytest.fixture(scope="module")
def rules(spark, sample):
    return Export(spark, sample).rules


@pytest.fixture
def emit(spark, store, rules):
    """Return a function that appends synthetic events to a table."""
    store.ensure_tables(rules.tables)

    def append_events(table: str, *events: dict) -> None:
        defaults = {
            "indexer_block_height": 1,
            "indexer_contract_id": "c",
            "indexer_ts": FIXED_NOW,
        }
        indexed_events = enumerate(events, store.last_id(table) + 1)
        rows = [
            {**defaults, "indexer_id": event_id, **event}
            for event_id, event in indexed_events
        ]
        store.append(
            table, make_df(spark, to_ddl(store.columns(table)), rows).coalesce(1)
        )

    return append_events


@pytest.fixture
def subscribe(store, rules, tmp_path):
    """Return a subscription factory. Calls share a state directory, so each simulates a restart."""
    state_dir = str(tmp_path / "view")
    return lambda name, key=(), sql=None: ViewSubscription(
        store, rules, state_dir, name, key, sql
    )


def corrupt_stored_events(tmp_path) -> None:
    # Corrupt the files on purpose so that any attempt to reread them fails.
    for path in tmp_path.glob("store/*/*/*/*.parquet"):
        path.write_bytes(b"unreadable")


@pytest.mark.parametrize(
    ("sql", "columns", "narrowed"),
    [
        ("FROM market_payment_tokens SELECT token", ["token"], 2),
        (
            "SELECT contract_id, account FROM token_balances",
            ["contract_id", "account"],
            1,
        ),
        (
            "SELECT left(member, 1) head, count(*) n FROM dao_member_left GROUP BY 1",
            ["head"],
            1,
        ),
        (
            "SELECT member, rank() OVER (ORDER BY log_id) place FROM dao_member_left",
            [],
            0,
        ),
        ("SELECT member FROM dao_member_left ORDER BY log_id LIMIT 3", [], 0),
        (
            "SELECT voter FROM dao_votes WHERE weight > (SELECT avg(weight) FROM dao_votes)",
            [],
            0,
        ),
        (
            "SELECT voter FROM dao_vote_cast UNION SELECT 'all' FROM dao_member_left",
            ["voter"],
            1,
        ),
    ],
)
def test_lineage_prunes_inputs_only_when_safe(subscribe, sql, columns, narrowed):
    lineage = subscribe("mine", sql={"mine": sql}).lineage
    assert (lineage.columns, len(lineage.hashes), lineage.reads_clock) == (
        columns,
        narrowed,
        False,
    )


def test_view_handles_null_keys_duplicates_and_repairs(store, emit, subscribe):
    sql = "SELECT to_addr who FROM token_transfer UNION ALL SELECT from_addr FROM token_transfer"
    view = subscribe("parties", sql={"parties": sql})
    assert view.read().isEmpty()
    emit("token_transfer", {"to_addr": "ann"}, {"from_addr": "cy", "to_addr": "cy"})
    view.advance()
    emit("token_transfer", {"from_addr": "ann"})
    view.follow().awaitTermination()
    assert Counter(collect_sorted(view.read())) == {(None,): 2, ("ann",): 2, ("cy",): 2}
    store.compact("token_transfer")
    assert view.advance() == 0
    store.update(
        "token_transfer", store.read_ids("token_transfer", 2, 3), delete_if="true"
    )
    assert view.advance() == 4 and collect_sorted(view.read()) == [(None,), ("ann",)]


def test_rejects_invalid_keys_mismatched_state_and_unknown_views(emit, subscribe):
    emit("dao_vote_cast", {"voter": "ann", "weight": 1}, {"voter": "ann", "weight": 2})
    with pytest.raises(PySparkException, match="does not tell"):
        subscribe("dao_votes", ["voter"]).advance()
    assert subscribe("dao_votes", ["weight"]).advance() == 2
    for name, key in (
        ("dao_votes", ["nothing"]),
        ("dao_votes", ["voter"]),
        ("unknown", []),
    ):
        with pytest.raises(InvalidView):
            subscribe(name, key)


def make_transfer_event(
    sender: str | None, receiver: str | None, amount, **extra_fields
) -> dict:
    return {"from_addr": sender, "to_addr": receiver, "amount": amount, **extra_fields}


def make_events_at_heights(heights, **values) -> list[dict]:
    return [{"indexer_block_height": height, **values} for height in heights]


SWAP = {"asset_in": "gold", "asset_out": "tin", "amount_in": 3, "amount_out": 2}
TRANSFER_BATCHES = [
    {
        "token_transfer": [make_transfer_event("", "ann", HUGE_AMOUNT)] * 2
        + [make_transfer_event("", "bo", 5), make_transfer_event("", "di", 1)]
    },
    {
        "token_transfer": [
            make_transfer_event("ann", "", HUGE_AMOUNT),
            make_transfer_event("bo", "cy", 5),
            make_transfer_event(None, "cy", None),
        ]
    },
]

# Collection "late" has transfers before its init event arrives; "never" has no init event.
LATE, NEVER = (
    {"indexer_contract_id": contract_id} for contract_id in ("late", "never")
)
COLLECTION_BATCHES = [
    {
        "nft_init": [{}],
        "nft_single": [
            make_transfer_event("", "ann", 3, token_id="1", **overrides)
            for overrides in ({}, LATE, NEVER)
        ],
        "nft_template_mint": [
            {"template_id": "1", **overrides} for overrides in ({}, LATE, NEVER)
        ],
        "nft_token_created": [
            {"token_id": "1", **overrides} for overrides in ({}, {}, LATE, NEVER)
        ],
        "nft_paused": make_events_at_heights([5]),
    },
    {
        "nft_init": [LATE, LATE],
        "nft_batch": [
            {"from_addr": "ann", "to_addr": "bo", "ids": '["1",2]', "amounts": "[3,1]"}
        ],
        "nft_template_mint": [{"template_id": "2", "copy_ids": '["3"]'}],
        "nft_properties_set": [{"token_id": "1"}] * 2,
        "nft_unpaused": make_events_at_heights([4]),
    },
]


def make_game_event(game_id: int | None, **values) -> dict:
    return {"game_id": game_id, **values}


def make_lottery_entry(lottery_id: int | None, participant: str | None, paid) -> dict:
    return {
        "lottery_id": lottery_id,
        "participant": participant,
        "paid": paid,
        "tickets": paid and 1,
    }


def make_listing_event(listing_id: int, seller: str, amount: int) -> dict:
    token_fields = {"nft_contract": "c", "token_id": "1"}
    return {
        "listing_id": listing_id,
        "seller": seller,
        "amount": amount,
        **token_fields,
    }


# The second batch adds another result for game 1, the first result for game 2, and a
# creation event for game 4 that arrives after its result.
GAME_BATCHES = [
    {
        "game_created": [
            make_game_event(game_id, actor="ann", game_type=1)
            for game_id in (1, 2, 3, None)
        ],
        "game_joined": [
            make_game_event(1, actor="bo"),
            make_game_event(3, actor="di"),
            make_game_event(4, actor="cy"),
        ],
        "game_won": [
            make_game_event(1, winner="ann"),
            make_game_event(3, winner="di"),
            make_game_event(4, winner="cy"),
        ],
    },
    {
        "game_created": [make_game_event(4, actor="bo")],
        "game_resign": [
            make_game_event(
                1, resigner="ann", indexer_ts=FIXED_NOW + timedelta(hours=1)
            )
        ],
        "game_draw": [make_game_event(2)],
    },
]

# Lottery 1 is drawn twice, lottery 2's sales total overflows and then returns to range,
# and lottery 4's creation event arrives after its sales.
LOTTERY_BATCHES = [
    {
        "lottery_created": [
            {"lottery_id": lottery_id, "creator": "ann"} for lottery_id in (1, 2, 3)
        ],
        "lottery_joined": [
            *(
                make_lottery_entry(lottery_id, "bo", 5)
                for lottery_id in (1, 3, 4, None)
            ),
            *[make_lottery_entry(2, "cy", HUGE_AMOUNT)] * 2,
            make_lottery_entry(3, None, None),
        ],
    },
    {
        "lottery_created": [{"lottery_id": 4, "creator": "bo"}, {}],
        "lottery_joined": [
            make_lottery_entry(2, "cy", -HUGE_AMOUNT),
            make_lottery_entry(1, "bo", 1),
            make_lottery_entry(None, "di", 1),
        ],
        "lottery_executed": [{"lottery_id": 1, "executed_at": 7, "burned": 2}] * 2,
        "lottery_payout": [{"lottery_id": 1, "winner": "bo", "amount": 4}],
    },
]

# The second batch changes only holdings; the third changes only listings.
LISTING_BATCHES = [
    {
        "market_listed": [
            make_listing_event(1, "ann", 2),
            make_listing_event(2, "ann", 3),
            make_listing_event(3, "bo", 1),
        ],
        "nft_single": [make_transfer_event("", "ann", 4, token_id="1")],
    },
    {"nft_single": [make_transfer_event("ann", "bo", 1, token_id="1")]},
    {
        "market_delisted": [{"listing_id": 1}],
        "market_listed": [make_listing_event(4, "bo", 1)],
    },
]

# Input batches for each view. The second batch covers late-arriving events and brings
# overflowed sums back in range.
BATCHES_BY_VIEW = {
    "token_balances": TRANSFER_BATCHES,
    "token_supply": TRANSFER_BATCHES,
    "token_overview": [
        {
            **TRANSFER_BATCHES[0],
            "token_init": [{"owner": "ann"}],
            "token_paused": make_events_at_heights([5]),
        },
        {
            **TRANSFER_BATCHES[1],
            "token_init": [{}, LATE],
            "token_owner_change": [{"new_owner": "bo"}],
        },
    ],
    "player_stats": GAME_BATCHES,
    "player_stats_by_type": GAME_BATCHES,
    "player_season_stats": GAME_BATCHES,
    "lottery_leaderboard": LOTTERY_BATCHES,
    "lottery_creator_stats": LOTTERY_BATCHES,
    "lottery_global_stats": LOTTERY_BATCHES,
    "unbacked_listings": LISTING_BATCHES,
    "nft_overview": COLLECTION_BATCHES,
    "nft_token_count": COLLECTION_BATCHES,
    "nft_token_info": COLLECTION_BATCHES,
    "nft_balances": COLLECTION_BATCHES,
    "nft_token_supply": COLLECTION_BATCHES,
    "nft_transfers": COLLECTION_BATCHES,
    "nft_template_tokens": COLLECTION_BATCHES,
    "pool_stabilizer_stats": [
        {
            "pool_fee": make_events_at_heights(
                [5], node_bucket=1, node_share=2, multiplier_bps=3
            )
        },
        {
            "pool_fee": [
                *make_events_at_heights([4], node_bucket=1, multiplier_bps=9),
                {"node_share": 7},
            ]
        },
    ],
    "bridge_balances": [
        {
            "bridge_deposit": [
                {"recipient": "ann", "amount": 7},
                {"recipient": "di", "amount": 1},
            ]
        },
        {
            "bridge_transfer": [make_transfer_event("ann", "bo", 7)],
            "bridge_unmap": [make_transfer_event("bo", "x", None)],
        },
    ],
    "bridge_stats": [
        {},
        {"bridge_deposit": [{"amount": 4}], "bridge_fee": [{"chain_fee": 1}]},
    ],
    "pool_liquidity": [
        {
            "pool_swap": [SWAP],
            "pool_add": [{"amount0": 9}, {"indexer_contract_id": "other"}],
        },
        {"pool_init": [{"asset0": "gold", "asset1": "tin"}] * 2},
    ],
    "pool_recent_swaps": [
        {"pool_swap": make_events_at_heights([*range(10, 70)] * 2, **SWAP)},
        {"pool_swap": make_events_at_heights([1, 40, 90])},
    ],
    "bridge_recent_deposits": [
        {"bridge_deposit": make_events_at_heights(range(10, 70), amount=1)},
        {"bridge_deposit": make_events_at_heights([1, 40, 90])},
    ],
    "lottery_recent_activity": [
        {"lottery_joined": make_events_at_heights([5, 7], tickets=2)},
        {"lottery_payout": make_events_at_heights([6], amount=3)},
    ],
}


@pytest.fixture
def follow_waves(store, rules, emit, subscribe, tmp_path):
    """Return a function that compares a view with a full recompute after each input batch.

    Files from earlier batches are unreadable during the incremental update.
    """

    def assert_matches_batch(name: str) -> None:
        for event_batch in BATCHES_BY_VIEW[name]:
            file_backups = {
                path: path.read_bytes()
                for path in tmp_path.glob("store/*/*/*/*.parquet")
            }
            for table, events in event_batch.items():
                emit(table, *events)
            expected_df = VIEWS[name](catalog_from_store(store, rules, FIXED_NOW))
            expected = expected_df.dtypes, collect_sorted(expected_df)
            # Corrupt the earlier files on purpose so that any attempt to reread them fails.
            for path in file_backups:
                path.write_bytes(b"unreadable")
            view = subscribe(name)
            assert (
                view.advance(FIXED_NOW)
                and (view.read().dtypes, collect_sorted(view.read())) == expected
            )
            for path, content in file_backups.items():
                path.write_bytes(content)

    return assert_matches_batch


@pytest.mark.parametrize("name", sorted(SUMMARY_VIEWS.keys() - {"ingest_health"}))
def test_summary_matches_batch_without_reading_history(follow_waves, tmp_path, name):
    follow_waves(name)
    assert not (tmp_path / "view" / "events").exists()


@pytest.mark.parametrize("name", sorted(ROLLUP_VIEWS))
def test_rollup_matches_batch_without_reading_history(follow_waves, name):
    follow_waves(name)


def test_rollup_recomputes_only_changed_game_and_handles_failed_commit_and_repair(
    store, emit, subscribe, monkeypatch
):
    def advance_and_collect() -> list[tuple]:
        view = subscribe("player_stats", ["player"])
        view.advance()
        return collect_sorted(
            view.read(), "player", "total_games", "draws", "active_games"
        )

    def spy_changed_slices(*args) -> upkeep.RecomputedSlices:
        slices = original_changed_slices(*args)
        recomputed_game_ids.update(collect_sorted(slices.rows, "row.game_id"))
        return slices

    emit(
        "game_created",
        *(make_game_event(game_id, actor="ann") for game_id in range(50)),
        make_game_event(50, actor="bo"),
    )
    advance_and_collect()
    emit("game_draw", make_game_event(7))
    recomputed_game_ids = set()
    original_changed_slices = upkeep.changed_slices
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(upkeep, "changed_slices", spy_changed_slices)
        patch.delattr(Results, "commit")
        advance_and_collect()
    assert recomputed_game_ids == {(7,)}
    assert advance_and_collect() == [("ann", 50, 1, 49), ("bo", 1, 0, 1)]
    store.update("game_created", store.read_ids("game_created", 50), delete_if="true")
    assert advance_and_collect() == [("ann", 49, 1, 48)]


def test_late_collection_init_backfills_rows_without_full_scan(
    emit, subscribe, monkeypatch
):
    emit(
        "nft_single",
        *(
            make_transfer_event("", "ann", 3, token_id="1", **overrides)
            for overrides in (LATE, NEVER)
        ),
    )
    view = subscribe("nft_balances")
    assert view.advance() == 0
    emit("nft_init", LATE)
    scanned_tables = set()
    original_read = TieredTable.read
    monkeypatch.setattr(
        TieredTable,
        "read",
        lambda table: scanned_tables.add(table.name) or original_read(table),
    )
    assert view.advance() == 1 and scanned_tables == {"admitted"}
    assert collect_sorted(view.read()) == [("late", "ann", "1", 3)]


def test_ingest_health_updates_without_rereading_raw_logs(
    spark, store, subscribe, tmp_path
):
    view = subscribe("ingest_health")
    for logs in ([], [(1, 20, "a"), (2, 30, "b")], [(3, 10, "a")]):
        rows = [make_raw_log(*log, "text") for log in logs]
        store.append(RAW_LOGS, make_df(spark, to_ddl(store.columns(RAW_LOGS)), rows))
        view.advance()
        corrupt_stored_events(tmp_path)
    metrics = collect_sorted(
        view.read(), "latest_block_height", "tracked_contracts", "total_logs"
    )
    assert metrics == [(30, 2, 3)] and view.advance() == 0


def test_balance_view_stores_no_slice_for_mint_and_burn_address(
    emit, subscribe, spark, tmp_path
):
    sql = {"rich": "SELECT * FROM token_balances WHERE balance >= 5"}
    view = subscribe("rich", ["contract_id", "account"], sql)
    for transfers in (
        [make_transfer_event("", "ann", 9), make_transfer_event("", "di", 5)],
        [make_transfer_event("ann", "bo", 6)],
    ):
        emit("token_transfer", *transfers)
        view.advance()
        corrupt_stored_events(tmp_path)
    emit("token_transfer", make_transfer_event("", None, 1))
    assert view.advance() == 0
    assert collect_sorted(view.read(), "account", "balance") == [("bo", 6), ("di", 5)]
    assert Results(spark, str(tmp_path / "view")).read("events").count() == 4


def test_trailing_totals_drop_key_when_repair_deletes_its_last_rows(
    store, emit, subscribe
):
    emit("pool_swap", SWAP, {**SWAP, "indexer_contract_id": "gone"})
    view = subscribe("pool_volume")
    view.advance(FIXED_NOW)
    store.update("pool_swap", store.read_ids("pool_swap", 2, 2), delete_if="true")
    view.advance(FIXED_NOW)
    assert {*collect_sorted(view.read(), "pool_contract")} == {("c",)}


def make_event_hours_ago(hours: float, **values) -> dict:
    return {"indexer_ts": FIXED_NOW - timedelta(hours=hours), **values}


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("pool_volume", "pool_swap", "amount_in"),
        ("bridge_volume", "bridge_deposit", "amount"),
    ],
)
def test_trailing_totals_match_batch(
    store, rules, emit, subscribe, name, table, column
):
    def assert_matches_batch(hours_later: int) -> None:
        now = FIXED_NOW + timedelta(hours=hours_later)
        view = subscribe(name)
        view.advance(now)
        expected_df = VIEWS[name](catalog_from_store(store, rules, now))
        assert (view.read().dtypes, collect_sorted(view.read())) == (
            expected_df.dtypes,
            collect_sorted(expected_df),
        )

    emit(
        table,
        *(
            make_event_hours_ago(hours, **{column: amount})
            for hours, amount in (
                (23, HUGE_AMOUNT),
                (22, HUGE_AMOUNT),
                (24, 1),
                (1, None),
            )
        ),
    )
    assert_matches_batch(0)
    emit(
        table,
        *(make_event_hours_ago(hours, **{column: 3}) for hours in (23, 700, 9000)),
    )
    for hours_later in (1, 2, 800, -5):
        assert_matches_batch(hours_later)


def test_window_expiry_evicts_old_timers_without_rereading_events(
    emit, subscribe, spark, tmp_path
):
    emit("pool_fee", make_event_hours_ago(700, lp_fee=1, node_share=2))
    view = subscribe("trailing_activity", ["event_table", "contract_id", "span"])
    view.advance(FIXED_NOW)
    corrupt_stored_events(tmp_path)
    emit("pool_fee", make_event_hours_ago(0, total_fee=10, lp_fee=1))
    view.advance(FIXED_NOW)
    corrupt_stored_events(tmp_path)
    view.advance(FIXED_NOW + timedelta(hours=24))
    changes = collect_sorted(
        view.changes(after=2), "span", "change", "old.total", "new.total"
    )
    assert changes == [("24h", "delete", 10, None), ("30d", "update", 13, 10)]
    assert Results(spark, str(tmp_path / "view")).read("timers").count() == 1


def lottery(lottery_id: int, hours_to_deadline: float | None) -> dict:
    deadline = hours_to_deadline and int(
        FIXED_NOW.timestamp() + 3600 * hours_to_deadline
    )
    return {"lottery_id": lottery_id, "creator": "ann", "deadline": deadline}


def test_recomputes_only_lotteries_that_reach_their_deadline(emit, subscribe, tmp_path):
    def restart_and_advance(**time_offset: int) -> ViewSubscription:
        view = subscribe("lottery_state", ["lottery_id"])
        view.advance(FIXED_NOW + timedelta(**time_offset))
        corrupt_stored_events(tmp_path)
        return view

    emit(
        "lottery_created",
        lottery(1, -1),
        lottery(2, 2),
        lottery(3, 50),
        lottery(4, None),
    )
    assert restart_and_advance().steps == restart_and_advance(hours=1).steps == 1
    emit("lottery_created", lottery(5, 3))
    restart_and_advance(hours=2)
    changes_df = restart_and_advance(hours=4).changes(after=1)
    assert collect_sorted(
        changes_df, "step", "lottery_id", "new.is_active", "new.is_closed"
    ) == [
        (2, 2, False, False),
        (2, 5, True, False),
        (3, 2, False, True),
        (3, 5, False, True),
    ]


def test_recomputes_global_stats_at_deadlines_and_on_clock_rollback(emit, subscribe):
    emit("lottery_created", lottery(1, 2), lottery(2, 50))
    view = subscribe("lottery_global_stats")
    actual = []
    for hours in (0, 1, 3, 4, 1):
        view.advance(FIXED_NOW + timedelta(hours=hours))
        actual.append((view.steps, view.read().first()["active_lotteries"]))
    assert actual == [(1, 2), (1, 2), (2, 1), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("condition", "steps", "rows"),
    [
        ("true", 1, [(1,)]),
        ("deadline < unix_seconds(current_timestamp()) - 1e10", 2, []),
    ],
)
def test_user_view_skips_recompute_unless_it_uses_current_time(
    emit, subscribe, condition, steps, rows
):
    emit("lottery_created", lottery(1, 50))
    sql = {"mine": f"SELECT lottery_id FROM lotteries_active WHERE {condition}"}
    view = subscribe("mine", sql=sql)
    for hours in (0, 1):
        view.advance(FIXED_NOW + timedelta(hours=hours))
    assert (view.steps, collect_sorted(view.read())) == (steps, rows)


def test_season_stats_skip_recompute_until_quarter_ends(emit, subscribe):
    emit("game_created", {"game_id": 1, "game_type": 1, "actor": "ann"})
    emit("game_won", {"game_id": 1, "winner": "ann"})
    view = subscribe("player_season_stats")
    time_offsets = (
        timedelta(0),
        timedelta(days=90, microseconds=-1),
        timedelta(days=90),
    )
    assert [view.advance(FIXED_NOW + offset) for offset in time_offsets] == [1, 0, 1]
    assert view.steps == 2 and view.read().isEmpty()
