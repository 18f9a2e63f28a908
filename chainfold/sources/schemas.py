"""Explicit schemas for all input tables. Schema inference is never used."""

from chainfold.functions.numbers import AMOUNT_TYPE

# The leading columns of every stored event table.
ENVELOPE_COLUMNS = {
    "indexer_id": "bigint",
    "indexer_block_height": "bigint",
    "indexer_tx_hash": "string",
    "indexer_output_hash": "string",
    "indexer_ts": "timestamp",
    "indexer_log_hash": "string",
    "indexer_contract_id": "string",
}

FEE_COLUMNS = {
    "asset": "string",
    "total_fee": AMOUNT_TYPE,
    "protocol_fee": AMOUNT_TYPE,
    "lp_fee": AMOUNT_TYPE,
    "node_share": AMOUNT_TYPE,
    "network_credit": AMOUNT_TYPE,
    "node_bucket": AMOUNT_TYPE,
    "multiplier_bps": AMOUNT_TYPE,
    "s_bps": AMOUNT_TYPE,
}

TABLE_SCHEMAS = {
    "contract_outputs": {
        "id": "string",
        "block_height": "bigint",
        "contract_id": "string",
        "inputs": "array<string>",
        "results": "array<struct<ret: string, ok: boolean, logs: array<string>>>",
    },
    "transaction_pool": {
        "id": "string",
        "anchr_height": "bigint",
        "first_seen": "timestamp",
        "required_auths": "array<string>",
        "ops": "array<struct<type: string, data: struct<action: string, payload: string>>>",
        "contract_id": "string",
        "status": "string",
    },
    "chain_blocks": {"block": "struct<block_number: bigint, timestamp: string>"},
    "block_ranges": {"start_block": "bigint", "end_block": "bigint", "ts": "string"},
    "pushed_frames": {"frame_no": "bigint", "frame": "string"},
    "state_entries": {
        "state_key": "string",
        "contract_id": "string",
        "value_hex": "string",
    },
    "discovered_contracts": {
        "id": "bigint",
        "contract_id": "string",
        "discover_event": "string",
        "block_height": "bigint",
        "discovered_at": "timestamp",
    },
    "contract_logs": {
        "id": "bigint",
        "block_height": "bigint",
        "tx_hash": "string",
        "contract_address": "string",
        "log": "string",
        "log_hash": "string",
        "ts": "timestamp",
    },
    "stored_fees": {**ENVELOPE_COLUMNS, **FEE_COLUMNS},
    "stored_deposits": {
        **ENVELOPE_COLUMNS,
        "recipient": "string",
        "sender": "string",
        "amount": AMOUNT_TYPE,
    },
}
