"""Jobs that run each operator with production settings, given a SparkSession and data directory.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``), ``conversations`` (``conv_id``,
``turn``, ``role``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``), each stored as
``<name>.parquet``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from chainfold.llm import bpe
from chainfold.llm.alignment import align_tokenizers
from chainfold.llm.chat import format_conversations
from chainfold.llm.decontamination import find_contamination
from chainfold.llm.language_id import fit_language_model, identify_language
from chainfold.llm.line_dedup import remove_repeated_chunks
from chainfold.llm.minhash import SimilarityConfig, find_similar_groups
from chainfold.llm.pieces import tokenizer_file
from chainfold.llm.quality_ranking import fit_ranker, pairs_from_labels, rank_documents
from chainfold.llm.quality_rules import build_quality_report
from chainfold.llm.simhash import find_near_duplicate_groups
from chainfold.llm.token_counts import count_tokens
from chainfold.llm.token_files import read_token_files, write_token_files
from chainfold.llm.whitening import fit_whitening, whiten
from chainfold.storage.scratch import Scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
WHITENED_COMPONENTS = 4
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    shingle_words=3, threshold=Fraction(85, 100)
)

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
_LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines from each document and report their positions."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {_QUALITY_HELD_OUT}"
    )
    ranker = fit_ranker(docs, pairs_from_labels(train_labels))
    return rank_documents(
        docs, ranker, Scratch(spark), train_labels, QUALITY_THRESHOLD
    ).selectExpr(
        "doc_id", f"{_QUALITY_HELD_OUT} AS held_out", "score", "int(kept) AS predicted"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlap spans."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), Scratch(spark)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with alternating roles and report the edits applied."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), Scratch(spark)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return build_quality_report(_read_texts(spark, data_dir), Scratch(spark))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {_LANGUAGE_HELD_OUT}"))
    return identify_language(docs, model).selectExpr(
        "doc_id", f"{_LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum.

    ``output_dir`` defaults to a new directory under the checkpoint directory.
    """
    output_dir = output_dir or Scratch(spark).new_path()
    write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_file(BYTE_TOKENIZER)
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_file(BYTE_TOKENIZER), packed=True
    )
    return tokenized.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_file(PIECE_TOKENIZER)
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and piece tokens, and score how typical the alignment is."""
    tokenizers = map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    digest_exprs = {"groups_sha256": "if(groups = '', '', sha2(groups, 256))"}
    return align_tokenizers(
        _read_texts(spark, data_dir), *tokenizers, Scratch(spark), digest_exprs
    ).documents


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the top whitened components, one row per component.

    ``deviation`` overflows 64 bits at roughly ten million vectors and is null beyond that;
    ``wide_deviation`` holds the same value with 38-digit precision.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings, WHITENED_COMPONENTS)
    coordinates = whiten(embeddings, model).selectExpr(
        "vec_id",
        "deviation AS wide_deviation",
        "posexplode(whitened) AS (axis, whitened)",
    )
    return coordinates.selectExpr(
        "vec_id",
        "axis + 1 AS component",
        f"{model.centre.count}L AS n",
        "try_cast(wide_deviation AS bigint) AS deviation",
        "whitened",
        f"get(from_json('{model.explained.tolist()}', 'array<double>'), axis) AS explained",
        f"{model.identity_error}D AS identity_error",
        "wide_deviation",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate component."""
    return find_similar_groups(
        _read_texts(spark, data_dir), Scratch(spark), NEAR_DUPLICATE_SIMILARITY
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
