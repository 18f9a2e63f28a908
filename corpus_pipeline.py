"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last preserve their input columns, regardless of name, and every stage returns an empty
DataFrame for empty input. Texts are never truncated.

    spark-submit corpus_pipeline.py FOLDER TARGET
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chainfold.llm import bpe
from chainfold.llm.decontamination import drop_contaminated
from chainfold.llm.jobs import BYTE_TOKENIZER, read_table
from chainfold.llm.language_id import fit_language_model, filter_by_language
from chainfold.llm.line_dedup import drop_repeated_chunks
from chainfold.llm.pieces import tokenizer_file
from chainfold.llm.simhash import drop_near_duplicates
from chainfold.session import build_session
from chainfold.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` column and keep confidently classified documents.

    Null and empty texts are dropped, as are all rows if none has a language label. Rows with a null
    ``lang`` are classified like any other, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen chunks of lines and drop documents that become empty as a result.

    ``n_chars`` is updated for shortened texts. Null and empty texts and duplicate rows are kept.
    """
    return drop_repeated_chunks(docs, length_column="n_chars")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of near-duplicates.

    Duplicate rows are reduced to one, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, Scratch(spark), shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` flag for whether the text round-trips.

    All rows are kept and null text is treated as empty. Input columns with these names are
    overwritten, and an input column named ``decoded`` is dropped.
    """
    tokenized = bpe.round_trip(docs, tokenizer_file(BYTE_TOKENIZER))
    return tokenized.withColumn("lossless", expr("decoded = coalesce(text, '')")).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Each output is written to the checkpoint directory and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and tokenize a corpus.")
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("target", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.target)
