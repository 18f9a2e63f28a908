"""Minimum-cost repair of conversation roles, and chat template rendering for training.

Conversations are processed in parts with a bounded number of turns. For a long conversation, each
part is reduced to a cost matrix, and the matrices are tree-reduced in bounded groups to find the
minimum-cost path through the whole conversation. That path determines each part's start and end
state, so parts can be repaired in parallel with the same result as a single-pass repair.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainfold.llm.turns import START_STATE, TurnAutomaton, min_plus_product
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup
from chainfold.operators.numbering import NumberedRows
from chainfold.storage.scratch import Scratch

TURNS_PER_PART = 256

_ROWS_PER_BATCH = 256
_COST_MATRIX_SCHEMA = "part bigint, costs array<array<double>>"
_RENDERED_SCHEMA = (
    "part bigint, text string, roles array<string>,"
    " answers array<struct<start: bigint, stop: bigint>>, n_turns bigint, n_merges bigint,"
    " n_relabels bigint, n_insertions bigint, cost bigint, n_marked_turns bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, the separator for merged turns, and the role whose turns are answers."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    answering: str = "assistant"

    @property
    def markers(self) -> list[str]:
        """The literal strings that mark the start and end of a turn."""
        return [
            *filter(None, map(str.strip, [*self.opening.split("{role}"), self.closing]))
        ]


def format_conversations(
    turns: DataFrame,
    scratch: Scratch,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) and apply a chat template.

    To make a conversation valid, a turn may be merged into the previous one, relabelled, or have
    empty turns inserted before it; text is never dropped or modified. Returns one row per
    ``conv_id`` and zero-based ``part``, covering at most ``part_turns`` turns. Concatenating
    ``text`` in part order gives the full conversation. Each row also has the ``roles`` of the turns
    it opens, ``answers`` spans as code point offsets into its text, ``n_turns`` before repair,
    ``n_merges``, ``n_relabels``, ``n_insertions`` and their total ``cost``. Text is not escaped:
    ``n_marked_turns`` counts turns that contain a template marker and could therefore spoof other
    turns. Filter out those conversations unless markers are encoded separately from text.

    Ties between equal-cost repairs are broken at the last turn where they differ, in favour of the
    role the automaton lists first, so the text does not depend on ``part_turns``.

    Turns are ordered by number (nulls last), then by role and text. Rows are deduplicated. Roles
    are trimmed and lowercased, and null or unknown roles are relabelled. Null text is treated as
    empty. Rows with a null ``conv_id`` form one conversation, other columns are ignored, and empty
    input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("a part needs room for two turns")
    turns = turns.selectExpr(
        "struct(conv_id) AS key",
        "struct(turn IS NULL AS unnumbered, turn, lower(trim(role)) AS role,"
        " coalesce(make_valid_utf8(text), '') AS text) AS turn",
    )
    turn_counts = aggregate(turns, ["key"], "count(*) AS size")
    long_conv_keys = scratch.stage(
        turn_counts.where(f"size > {part_turns}").select("key")
    )
    short_convs = _group_turns_by_part(
        lookup(turns, long_conv_keys, ["key"], "left_anti").selectExpr(
            "*", "0L AS part"
        )
    )
    long_conv_parts = _split_long_conversations(
        lookup(turns, long_conv_keys, ["key"], "left_semi"),
        scratch,
        automaton,
        part_turns,
    )
    render = partial(_render_part, automaton=automaton, template=template)
    return _flat_map(
        union_by_name(short_convs, long_conv_parts), render, _RENDERED_SCHEMA
    ).selectExpr("key.conv_id", "* EXCEPT (key)")


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    return aggregate(turns, ["key", "part"], "sort_array(collect_set(turn)) AS turns")


def _split_long_conversations(
    turns: DataFrame, scratch: Scratch, automaton: TurnAutomaton, size: int
) -> DataFrame:
    """Split long conversations into parts, each with its ``first`` and ``last`` state."""
    numbered = NumberedRows(turns.distinct(), ["key", "turn"], scratch).all()
    conv_offsets = aggregate(
        numbered, ["key"], "min(ordinal) AS origin", "count(*) AS turns"
    )
    conv_offsets, metrics = scratch.stage_measured(
        conv_offsets, longest="coalesce(max(turns), 0)"
    )
    parts = _group_turns_by_part(
        lookup(numbered, conv_offsets, ["key"], "inner").selectExpr(
            "key", "turn", f"(ordinal - origin) DIV {size} AS part"
        )
    )

    def compute_part_costs(row: dict) -> list[dict]:
        return [
            {
                **row,
                "costs": min_plus_product(
                    [*map(automaton.matrix, row["role"])]
                ).tolist(),
            }
        ]

    part_costs = _flat_map(
        parts.selectExpr("key", "part", "turns.role"),
        compute_part_costs,
        _COST_MATRIX_SCHEMA,
    )
    states = _boundary_states(
        part_costs, -(-metrics["longest"] // size), automaton, size
    )
    return parts.join(states, ["key", "part"])


def _boundary_states(
    parts: DataFrame, max_parts: int, automaton: TurnAutomaton, size: int
) -> DataFrame:
    """Compute each part's start and end state from the ``costs`` matrices.

    ``max_parts`` is an upper bound on the number of parts per conversation.
    """
    groups = aggregate(
        parts,
        ["key", f"part DIV {size} AS group"],
        "sort_array(collect_list(struct(part, costs))).costs AS steps",
    ).withColumnRenamed("group", "part")

    def compute_group_costs(row: dict) -> list[dict]:
        return [{**row, "costs": min_plus_product(np.array(row["steps"])).tolist()}]

    def resolve_boundaries(row: dict) -> Iterator[dict]:
        states = _states(row, np.array(row["steps"]), automaton)
        for step, (first, last) in enumerate(
            zip(states, [*states[1:-1], row.get("last")])
        ):
            yield {"part": row["part"] * size + step, "first": first, "last": last}

    if max_parts > size:
        group_costs = _flat_map(groups, compute_group_costs, _COST_MATRIX_SCHEMA)
        states = _boundary_states(group_costs, -(-max_parts // size), automaton, size)
        groups = groups.join(states, ["key", "part"])
    return _flat_map(groups, resolve_boundaries, "part bigint, first int, last int")


def _states(
    row: dict, cost_matrices: Iterable[np.ndarray], automaton: TurnAutomaton
) -> list[int]:
    """Return the minimum-cost state path from the row's ``first`` state to its ``last``.

    A row with no ``first`` state starts its conversation, and one with no ``last`` state ends it.
    """
    return automaton.cheapest_states(
        cost_matrices, row.get("first") or START_STATE, row.get("last")
    )


def _render_part(
    row: dict, automaton: TurnAutomaton, template: ChatTemplate
) -> list[dict]:
    turns = row["turns"]
    states = _states(row, [automaton.matrix(turn["role"]) for turn in turns], automaton)
    builder = _ChatTextBuilder(template, in_turn=states[0] != START_STATE)
    markers = template.markers
    n_marked_turns = sum(
        any(marker in turn["text"] for marker in markers) for turn in turns
    )
    stats = Counter(n_turns=len(turns), n_marked_turns=n_marked_turns)
    for turn, from_state, to_state in zip(turns, states, states[1:]):
        edit = automaton.edit(turn["role"], from_state, to_state)
        if not edit.merged:
            builder.open(*edit.inserted, edit.role)
        elif turn["text"]:
            builder.write(template.separator)
        builder.write(turn["text"], is_answer=edit.role == template.answering)
        stats.update(
            n_merges=edit.merged,
            n_relabels=edit.relabelled,
            n_insertions=len(edit.inserted),
            cost=edit.cost,
        )
    if row["last"] is None:
        closing_roles = automaton.closings[states[-1]]
        builder.open(*closing_roles)
        builder.write(template.closing)
        stats.update(
            n_insertions=len(closing_roles),
            cost=automaton.costs.insertion * len(closing_roles),
        )
    text = "".join(builder.texts)
    return [
        {
            **row,
            **stats,
            "text": text,
            "roles": builder.roles,
            "answers": builder.answers,
        }
    ]


class _ChatTextBuilder:
    """Builder for a part's text. A turn closes when the next opens, so merges can span parts."""

    def __init__(self, template: ChatTemplate, in_turn: bool):
        self._template = template
        self._in_turn = in_turn
        self._length = 0
        self.texts: list[str] = []
        self.roles: list[str] = []
        self.answers: list[tuple[int, int]] = []

    def open(self, *roles: str) -> None:
        for role in roles:
            if self._in_turn:
                self.write(self._template.closing)
            self.write(self._template.opening.replace("{role}", role))
            self.roles.append(role)
            self._in_turn = True

    def write(self, text: str, is_answer: bool = False) -> None:
        if text and is_answer:
            self.answers.append((self._length, self._length + len(text)))
        self.texts.append(text)
        self._length += len(text)


def _flat_map(
    df: DataFrame, row_fn: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``row_fn`` over the rows, returning ``key`` plus the columns in ``schema_ddl``."""
    schema = StructType([df.schema["key"], *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                results = [
                    {**result, "key": row["key"]}
                    for row in rows
                    for result in row_fn(row)
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)
