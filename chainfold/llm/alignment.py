"""Corpus-wide token alignment between two tokenizers.

Texts are tokenized in a single pass that spills one record per linked id pair and document into
compressed runs. The runs' pair counts are tree-merged into one total per radix. Each run is then
looked up against that total to compute per-document sums. Each task handles only a few runs, so
neither a pair that occurs in every document nor a large group of duplicates causes skew.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainfold.functions.sql import quoted
from chainfold.llm.batches import (
    BATCH_BYTES,
    TEXT_OR_EMPTY,
    WorkerSingleton,
    split_by_size,
    flat_bytes,
)
from chainfold.llm.spill_runs import (
    DOCUMENT_BITS,
    ID_BITS,
    PairCounts,
    merge_pair_counts,
    spill,
)
from chainfold.llm.token_groups import Aligner, read_source
from chainfold.operators.joins import with_event_aggregates
from chainfold.storage.scratch import Scratch

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_RUN_SCHEMA = "radix int, tally binary, postings binary"
_CONTRIBUTION_COLUMNS = ("number", "n_best", "count_sum")


@dataclass(frozen=True)
class SpillConfig:
    """Tuning options for spilling and merging. They do not affect results.

    A task spills once its buffer reaches ``records``, partitioning the output into runs by
    ``radix_bits`` bits of the first id. Each merge combines about ``fan_in`` runs.
    """

    records: int = 2**21
    radix_bits: int = 5
    fan_in: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.records <= 2 ** (DOCUMENT_BITS - 1) and 0 <= self.radix_bits <= 16
        ):
            raise ValueError(
                "a spill takes up to 2**22 records, and a radix up to 16 bits"
            )
        if self.fan_in < 2:
            raise ValueError("a merge needs at least two runs")


@dataclass(frozen=True)
class Alignment:
    """Alignment result: ``documents`` has one row per document, ``pairs`` one per linked id pair.

    The columns of ``pairs`` are ``a_id``, ``b_id``, the count ``n_documents``, and ``is_best``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    scratch: Scratch,
    output_exprs: Mapping[str, str] | None = None,
    spilling: SpillConfig = SpillConfig(),
) -> Alignment:
    """Align the output of two tokenizers on each full text, prefixed with a space.

    Special token strings are treated as plain text. Tokens are split into groups at the byte
    offsets where both tokenizers end a token, and each A token is linked to every B token in its
    group. An id pair's count is the number of documents in which it is linked. A pair is best if
    it has the highest count for its A id, ties included.

    Each document row has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the number of
    best links (``n_best``), the sum of its link counts (``count_sum``), and ``groups``, the ids
    formatted as ``a1,a2|b1;a3|b2,b3``. That column is several times the size of the corpus, so
    ``output_exprs`` can map column names to SQL expressions over it to return instead.

    A text yields no tokens (zero counts and empty ``groups``) if it is null or empty, or if either
    tokenizer's tokens do not reconstruct it. Every row counts as a document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    output_exprs = {"groups": "groups"} if output_exprs is None else output_exprs
    spilled = _align_and_spill(docs, path_a, path_b, spilling).selectExpr(
        "* EXCEPT (groups)",
        *(f"{sql} AS kept{i}" for i, sql in enumerate(output_exprs.values())),
    )
    spilled, metrics = scratch.stage_measured(spilled, runs="count(radix)")
    runs = spilled.where("radix IS NOT NULL").select(
        "number", "radix", "tally", "postings"
    )
    n_buckets = -(-metrics["runs"] // (spilling.fan_in << spilling.radix_bits)) or 1
    totals = _merged(runs, n_buckets, spilling.fan_in, scratch)

    sum_exprs = (f"sum({name}) AS {name}" for name in _CONTRIBUTION_COLUMNS[1:])
    contributions = _compute_contributions(runs, totals, n_buckets)
    documents = with_event_aggregates(
        spilled.where("radix IS NULL"), contributions, "number", *sum_exprs
    )
    documents = documents.selectExpr(
        "doc_id",
        *_SIZE_COLUMNS,
        *(f"coalesce({name}, 0) AS {name}" for name in _CONTRIBUTION_COLUMNS[1:]),
        *(f"kept{i} AS {quoted(name)}" for i, name in enumerate(output_exprs)),
    )
    pair_schema = "a_id bigint, b_id bigint, n_documents bigint, is_best boolean"
    return Alignment(documents, totals.mapInArrow(_pairs, pair_schema))


def _align_and_spill(
    docs: DataFrame, path_a: str, path_b: str, spilling: SpillConfig
) -> DataFrame:
    """Align the documents and return one row per document plus one per spilled run.

    ``number`` identifies the document, or a run's first document. Each task numbers its own
    documents, so a task retry replaces both kinds of row together.
    """
    aligner = WorkerSingleton(
        docs.sparkSession, Aligner, (read_source(path_a), read_source(path_b))
    )
    size_fields = ", ".join(f"{name} bigint" for name in _SIZE_COLUMNS)
    schema = StructType.fromDDL(
        f"number bigint, {size_fields}, groups string, {_RUN_SCHEMA}"
    )
    schema.add("doc_id", docs.select("doc_id").schema[0].dataType)
    texts = docs.selectExpr(
        "doc_id", f"{TEXT_OR_EMPTY} AS text", "monotonically_increasing_id() AS number"
    )
    align = partial(
        _align_partition,
        aligner=aligner,
        spilling=spilling,
        schema=to_arrow_schema(schema),
    )
    return texts.mapInArrow(align, schema)


def _align_partition(
    batches: Iterator[pa.RecordBatch],
    aligner: WorkerSingleton[Aligner],
    spilling: SpillConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    def spill_buffer() -> pa.RecordBatch:
        rows = [
            {"number": first_doc, **run._asdict()}
            for run in spill(buffer, spilling.radix_bits)
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    buffer, n_documents = [], 0
    for batch in batches:
        for start, end in split_by_size(
            np.diff(flat_bytes(batch["text"])[1]), BATCH_BYTES
        ):
            doc_ids, texts, numbers = batch[start:end].columns
            first_doc = numbers[0].as_py() - n_documents
            aligned = aligner.get()(texts, n_documents)
            columns = {
                "doc_id": doc_ids,
                "number": numbers,
                "groups": aligned.groups,
                **aligned.sizes,
            }
            null_columns = {
                field.name: pa.nulls(len(texts), field.type) for field in schema
            }
            yield pa.record_batch(null_columns | columns, schema)

            buffer.append(aligned.records)
            n_documents += len(texts)
            if (
                n_documents + sum(len(records.keys) for records in buffer)
                >= spilling.records
            ):
                yield spill_buffer()
                buffer, n_documents = [], 0
    if buffer:
        yield spill_buffer()


def _with_hash_bucket(runs: DataFrame, n_buckets: int) -> DataFrame:
    return runs.selectExpr("*", f"pmod(xxhash64(number), {n_buckets}) AS slice")


def _merged(
    runs: DataFrame, n_buckets: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Tree-merge runs into one ``tally`` per radix. Each pass reduces every bucket to one run."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        counts = merge_pair_counts(bucket["tally"].to_pylist())
        return pa.table(
            {
                "radix": bucket["radix"][:1],
                "number": bucket["slice"][:1],
                "tally": [counts],
            }
        )

    grouped = _with_hash_bucket(
        runs.select("radix", "number", "tally"), n_buckets
    ).groupBy("radix", "slice")
    merged = scratch.stage(
        grouped.applyInArrow(merge_bucket, "radix int, number bigint, tally binary")
    )
    return (
        merged
        if n_buckets == 1
        else _merged(merged, -(-n_buckets // fan_in), fan_in, scratch)
    )


def _compute_contributions(
    runs: DataFrame, totals: DataFrame, n_buckets: int
) -> DataFrame:
    """Compute each run's partial ``n_best`` and ``count_sum`` per document ``number``."""

    def compute_partial_sums(bucket: pa.Table, total: pa.Table) -> pa.Table:
        counts = PairCounts(total["tally"][0].as_py())
        partial_sums = [np.empty((3, 0), np.int64)]
        for run in bucket.to_pylist():
            partial_sums.append(counts.contributions(run["tally"], run["postings"]))
            partial_sums[-1][0] += run["number"]
        return pa.table([*np.hstack(partial_sums)], _CONTRIBUTION_COLUMNS)

    totals = totals.selectExpr(
        "radix", "tally", f"explode(sequence(0L, {n_buckets - 1})) AS slice"
    )
    cogrouped = (
        _with_hash_bucket(runs, n_buckets)
        .groupBy("radix", "slice")
        .cogroup(totals.groupBy("radix", "slice"))
    )
    return cogrouped.applyInArrow(
        compute_partial_sums,
        ", ".join(f"{name} bigint" for name in _CONTRIBUTION_COLUMNS),
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for totals in map(PairCounts, batch["tally"].to_pylist()):
            columns = [
                *np.divmod(totals.pairs, 2**ID_BITS),
                totals.counts,
                totals.is_best,
            ]
            yield pa.record_batch(columns, ["a_id", "b_id", "n_documents", "is_best"])
