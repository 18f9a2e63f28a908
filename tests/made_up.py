"""Generate a small synthetic export of edge cases. All accounts, hashes and corrupt data are fake.

Ids, accounts and heights are sampled from low-cardinality sets, so duplicates, ties, missing
creation events and null keys are common.
"""

import base64
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from chainfold.sources.schemas import FEE_COLUMNS, TABLE_SCHEMAS

NOW = datetime(2026, 4, 20, tzinfo=UTC)
TIMES = [NOW - timedelta(days=days) for days in (-1, 0.5, 1, 3, 7, 19, 20, 30, 40, 45)]
HEIGHTS = [
    8_399_999,
    8_400_000,
    8_400_240,
    *range(8_419_998, 8_420_002),
    8_425_000,
    8_425_001,
]
ACCOUNTS = ["acct:a", "acct:A", "acct:b", "acct:é", "acct:\U0001f701", "acct:～", ""]
ASSETS = ["x", "y", "X"]
FLAGS = ["true", "true", "1", "NO", " y", "false", "TRUE", "on", "maybe"]
AMOUNTS = [
    "0",
    "1",
    "2",
    "3",
    "5",
    "7",
    "2.5",
    "-4",
    "1e1",
    "0.0000005",
    "123456789012345678901",
]
PATCHED_FIELDS = [
    "name",
    "url",
    "outcomeMeta",
    "durationHours",
    "quorumPercent",
    "membershipNFT",
]

# Candidate values for columns that the views interpret.
VALUES = {
    "asset": ASSETS,
    "asset0": ASSETS,
    "asset1": ASSETS,
    "asset_in": ASSETS,
    "asset_out": ASSETS,
    "token_id": ["1", "2", "t"],
    "nft_contract": ["nft0", "nft1", "elsewhere"],
    "soulbound": ["true", "True", "false"],
    "amount": [*AMOUNTS, " 6 ", "many"],
    "field": [*PATCHED_FIELDS, "proposalsMembersOnly", "Name"],
    "new_value": ["", " 12.5", "yes", "0", "text:more", "1e40"],
    "fmp": ["true", "TRUE", "false", "0", "0.0", "1.5", "-1"],
    "operation": [
        "place",
        "place",
        "place",
        "place",
        "add",
        "add",
        "choose",
        "choose",
        "color",
    ],
    "choice": ["swap", "stay", "add", "add", "", "", "", ""],
    "game_type": ["1", "2", "3", "3", "3", "4", "6", "6", "6", "9"],
    "cell": ["-1", "0", "1", "8", "9", "224", "225"],
    "deadline": [str(int(NOW.timestamp()) + seconds) for seconds in (-1, 0, 1)],
}
ARRAYS = ['["1",2,"t"]', '[1,"3",2.5,4]', "[null,1]", '["1","1"]', "[]", '"none"']

# Multipliers for the number of logs generated per table.
WEIGHTS = {
    "game_swap": 25,
    "game_created": 5,
    "game_joined": 4,
    "nft_init": 0.3,
    "pool_init": 0.3,
}
CLOSING_SUFFIXES = (
    "delisted",
    "cancelled",
    "settled",
    "closed",
    "won",
    "resign",
    "timeout",
    "draw",
)


def write_export(
    output_dir: Path, sample_dir: Path, tables: dict[str, list[dict]]
) -> Path:
    """Write an export using a sample export's schemas and rules. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for rules_file in ("event_mappings.parquet", "earlier_mappings.parquet"):
        parquet.write_table(
            parquet.read_table(sample_dir / rules_file), output_dir / rules_file
        )
    for name in TABLE_SCHEMAS:
        schema = parquet.read_schema(sample_dir / f"{name}.parquet")
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        parquet.write_table(arrow_table, output_dir / f"{name}.parquet")
    return output_dir


class EdgeCaseRowGenerator:
    """Generates random rows for all tables based on the rules of a sample export."""

    def __init__(self, sample_dir: Path, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.rules = parquet.read_table(
            sample_dir / "event_mappings.parquet"
        ).to_pylist()
        self.bridge = next(
            rule["address"] for rule in self.rules if rule["app"] == "bridge"
        )
        self.templates = {
            r["app"]: r["discover_event"] for r in self.rules if r["discover_event"]
        }

    def tables(self) -> dict[str, list[dict]]:
        """Return generated rows keyed by table name."""
        logs = self._raw_logs()
        outputs = [self._output(i, logs) for i in range(300)]
        transactions = [self._transaction(i) for i in range(150)]
        registered = [
            (f"{app}{n}", event)
            for app, event in self.templates.items()
            for n in range(3)
        ]
        return {
            "contract_logs": logs,
            "contract_outputs": outputs + outputs[:30],
            "transaction_pool": transactions + transactions[:30],
            "discovered_contracts": [
                {"id": i, "contract_id": contract, "discover_event": event}
                for i, (contract, event) in enumerate(
                    [*registered, ("stray", "unknown")], 1
                )
            ],
            "chain_blocks": [{"block": self._maybe(self._block())} for _ in range(8)],
            "block_ranges": [self._range() for _ in range(6)],
            "pushed_frames": [self._frame(i, logs) for i in range(1, 200)],
            "state_entries": [
                {
                    "contract_id": self.bridge,
                    "state_key": f"a-{account}",
                    "value_hex": value,
                }
                for account, value in zip(
                    [*ACCOUNTS, "acct:reserve.desk"],
                    [
                        "00FfFFFFFFFFFFFFFFFFFFFF",
                        "1",
                        "zz",
                        "F" * 27,
                        "0",
                        "F" * 26,
                        "9",
                        "2a",
                    ],
                )
            ],
            "stored_fees": [self._fee(log) for log in logs if "fee" in log["log"][:5]],
            "stored_deposits": [self._deposit(i) for i in range(1, 60)],
        }

    def _maybe(self, value, null_rate: float = 0.12):
        return None if self.random.random() < null_rate else value

    def _value(self, rule: dict, field: dict) -> str:
        name, kind = field["name"], field["kind"]
        if kind != "string" and self.random.random() < 0.02:
            return self.pick(["1e40", "1.5", "junk", ""])
        if name in VALUES:
            return self.pick(VALUES[name])
        if kind == "bigint":
            return str(
                self.random.randrange(
                    60 if rule["app"] == "game" and "_id" in name else 7
                )
            )
        if kind == "string":
            return self.pick(
                ACCOUNTS + [f"contract:{self.bridge}"] * (rule["app"] == "bridge")
            )
        return self.pick(AMOUNTS if kind == "numeric" else FLAGS)

    def _log(self, rule: dict) -> str:
        text = (
            self._json(rule) if rule["parse_mode"] == "json" else self._delimited(rule)
        )
        return self.pick([text] * 25 + [text[: len(text) // 2], f" {text}\n"])

    def _json(self, rule: dict) -> str:
        document = {"type": rule["log_type"]}
        for field in rule["field_list"]:
            *parent_keys, key = field["selector"].split(".")[1:]
            node = document
            for parent_key in parent_keys:
                node = node.setdefault(parent_key, {})
            value = self._value(rule, field)
            if field["name"] in ("ids", "amounts", "copy_ids"):
                value = json.loads(self.pick(ARRAYS))
            elif value.isdigit() and self.pick([True, False]):
                value = int(value)
            node[key] = self._maybe(value)
        return json.dumps(document, ensure_ascii=self.pick([True, False]))

    def _delimited(self, rule: dict) -> str:
        token_count = self.pick([field["token_count"] for field in rule["field_list"]])
        fields = [
            field for field in rule["field_list"] if field["token_count"] == token_count
        ]
        key_prefix = f"k{rule['key_delimiter']}" if rule["key_delimiter"] else ""
        tokens = [
            rule["log_type"],
            *(key_prefix + self._value(rule, field) for field in fields),
        ]
        if self.random.random() < 0.15:
            tokens = tokens[: self.random.randrange(1, len(tokens))]
        return (rule["token_delimiter"] or self.pick([" ", " \t"])).join(tokens)

    def _contract(self, rule: dict) -> str:
        return rule["address"] or f"{rule['app']}{self.random.randrange(4)}"

    def _raw_logs(self) -> list[dict]:
        rows = set()
        for rule in self.rules:
            table = rule["event_table"]
            for _ in range(
                int(
                    20
                    * WEIGHTS.get(
                        table, 0.25 if table.endswith(CLOSING_SUFFIXES) else 1
                    )
                )
            ):
                event_key = (
                    self.pick(HEIGHTS),
                    f"tx{self.random.randrange(200)}",
                    self._log(rule),
                )
                rows |= {
                    (*event_key, self._contract(rule))
                    for _ in range(self.pick([1, 1, 1, 2]))
                }
        rows = self.random.sample(sorted(rows), len(rows))
        return [
            {
                "id": 2 * i + 1,
                "block_height": height,
                "tx_hash": tx_hash,
                "contract_address": contract,
                "log": log,
                "log_hash": hashlib.md5(log.encode()).hexdigest(),
                "ts": self.pick(TIMES),
            }
            for i, (height, tx_hash, log, contract) in enumerate(rows)
        ]

    def _output(self, index: int, logs: list[dict]) -> dict:
        rule = self.pick(self.rules[:31] if index % 4 else self.rules)
        app_rules = [other for other in self.rules if other["app"] == rule["app"]]
        contract = self._contract(rule)
        height = self.pick([*HEIGHTS, 8_425_002, 8_430_000])
        inputs = [
            f"tx{self.random.randrange(200)}{self.pick(['', '-1'])}" for _ in range(2)
        ]
        texts = [
            [self._log(self.pick(app_rules)) for _ in range(self.pick([0, 1, 2]))]
            for _ in range(3)
        ]
        if index % 5 == 0:
            stored_log = self.pick(logs)
            contract = stored_log["contract_address"]
            height = stored_log["block_height"]
            inputs[0], texts[0] = stored_log["tx_hash"], [
                stored_log["log"],
                None,
                stored_log["log"],
            ]
        return_value = self.pick(
            ['{"amount_out":"7x","lp_minted":3,"amount0":1.9}', "{", "[]"]
        )
        results = [
            self._maybe(
                {
                    "ret": return_value,
                    "ok": self.pick([True, True, False]),
                    "logs": logs,
                }
            )
            for logs in map(self._maybe, texts)
        ]
        return {
            "id": f"out{index}",
            "block_height": self._maybe(height, 0.03),
            "contract_id": self._maybe(contract, 0.03),
            "inputs": self._maybe([self._maybe(tx_id) for tx_id in inputs]),
            "results": self._maybe(results, 0.03),
        }

    def _transaction(self, index: int) -> dict:
        actions = [
            "swap",
            "deposit",
            "remove_liquidity",
            "init",
            "register_pool",
            "execute",
            "",
        ]
        numbers = [0, "0", "", None, 12, " 34kg", "-5", "kg", 2.9]
        arguments = {
            "type": self.pick([*actions, 7]),
            "recipient": self.pick([*ACCOUNTS[-2:], None, 0]),
            "to": self.pick(ACCOUNTS),
            "metadata": self.pick(
                [None, "x", {"amount0": self.pick(numbers), "lp_amount": 8}]
            ),
            **{
                key: self.pick([*ASSETS, "É", None])
                for key in ("asset_in", "asset0", "asset1")
            },
            **{
                key: self.pick(numbers)
                for key in ("amount_in", "amount0", "lp_amount", "fee_bps")
            },
        }
        args_json = json.dumps(arguments)
        raw_payloads = [
            args_json.encode(),
            json.dumps(args_json).encode(),
            b"[1]",
            b"\xff{}",
        ]
        payloads = [
            json.dumps({"Data": base64.b64encode(raw).decode()}) for raw in raw_payloads
        ]
        payloads += [args_json] * 6 + [
            json.dumps(args_json),
            args_json + "}",
            '{"Data":""}',
            '{"Data":"%"}',
        ]
        data = {
            "action": self._maybe(self.pick(actions)),
            "payload": self.pick(payloads),
        }
        return {
            "id": f"tx{index}",
            "anchr_height": self._maybe(self.pick(HEIGHTS), 0.4),
            "first_seen": self._maybe(self.pick(TIMES)),
            "required_auths": self._maybe(
                self.random.sample([*ACCOUNTS, None], index % 3)
            ),
            "ops": self._maybe(
                [{"data": self._maybe(data, 0.05)}] * self.pick([0, 1, 1, 2]), 0.05
            ),
            "contract_id": self.pick([self.bridge, "pool0"]),
            "status": self.pick(["CONFIRMED", "FAILED"]),
        }

    def _time_text(self) -> str | None:
        text = self.pick(TIMES).strftime("%Y-%m-%dT%H:%M:%S")
        return self.pick(
            [text] * 4 + [f"{text}Z"] * 3 + [text[:10], "2026-02-30T00:00:00", None]
        )

    def _block(self) -> dict:
        return {
            "block_number": self._maybe(self.pick(HEIGHTS[:5])),
            "timestamp": self._time_text(),
        }

    def _range(self) -> dict:
        start, end = (self._maybe(self.pick([0, *HEIGHTS])) for _ in range(2))
        return {"start_block": start, "end_block": end, "ts": self._time_text()}

    def _frame(self, frame_no: int, logs: list[dict]) -> dict:
        stored_log = self.pick(logs[:25])
        heights = [stored_log["block_height"], 8_400_000, 8_430_000, "8430000", 1.5]
        event = {
            "blockHeight": self.pick(heights),
            "txHash": self.pick([stored_log["tx_hash"]] * 4 + [None, 7]),
            "contractAddress": stored_log["contract_address"],
            "log": self.pick([stored_log["log"]] * 6 + [None, {}]),
            "timestamp": self._time_text(),
        }
        frame_type = self.pick(["data"] * 12 + ["ka", "error"])
        text = json.dumps(
            {
                "type": frame_type,
                "payload": {"data": {"logs": self._maybe(event, 0.05)}},
            }
        )
        return {
            "frame_no": frame_no,
            "frame": self.pick([text] * 15 + [text[:40], text + "x"]),
        }

    def _envelope(self, indexer_id: int, height: int, tx_hash: str) -> dict:
        return {
            "indexer_id": indexer_id,
            "indexer_block_height": height,
            "indexer_tx_hash": tx_hash,
            "indexer_ts": self.pick(TIMES),
        }

    def _fee(self, log: dict) -> dict:
        event_key = f"{log['block_height']}:{log['tx_hash']}:{log['log']}".encode()
        null_rate = self.pick([0, 0.3, 1])
        return {
            **self._envelope(log["id"], log["block_height"], log["tx_hash"]),
            "indexer_log_hash": self._maybe(hashlib.sha256(event_key).hexdigest()),
            "indexer_contract_id": self._maybe(log["contract_address"]),
            **{
                name: self._maybe(Decimal(self.pick(AMOUNTS[:8])), null_rate)
                for name in FEE_COLUMNS
            },
            "asset": self._maybe(self.pick(ASSETS), null_rate),
        }

    def _deposit(self, index: int) -> dict:
        account = self.pick(ACCOUNTS[:4])
        tx_hash = self.pick(
            [f"tx{index}"] * 4 + [f"snapshot-{account}", f"backfill-{account}"]
        )
        return {
            **self._envelope(3 * index, self.pick([0, *HEIGHTS]), tx_hash),
            "recipient": self._maybe(self.pick(ACCOUNTS)),
            "sender": self._maybe(self.pick(ACCOUNTS)),
            "amount": self._maybe(Decimal(self.pick(AMOUNTS[:8]))),
        }
