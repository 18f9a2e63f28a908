"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import string
from collections import Counter

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"key rest given found lines spans span first label fingerprint seed words covered".split(),
    *"score kept reason n_words n_tokens token_ids strength item_id shard ids _salt _rank".split(),
    "odd.`name",
)


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate synthetic text from an alphabet, with Zipf-like word frequencies."""
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=2 + n.bit_length() // 2))
        for n in range(2000)
    ]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


LONG_TEXT = generate_text(0, 150_000).replace("e ", ".\n")

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n "),
    (4, "12 345 !?"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (5, generate_text(6, 80)),
    (None, generate_text(7, 80)),
    (None, None),
    (
        -(2**63),
        "Zoë's\u00a0naïve  café\r\n\r\n你好，世界 \U0001f701<|endoftext|> <s>\x00\x0b ▁ ",
    ),
    (2**63 - 1, LONG_TEXT),
]

# Texts built from characters that tokenizers split on, and near misses.
EDGE_CASE_TEXTS = strategies.lists(
    strategies.lists(
        strategies.sampled_from(
            [
                *" " * 6,
                *"\n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000▁\x00aaeZ1.,!#'s-éà中\u0301\U0001f701",
                *"'ll the ing <|endoftext|> <|endo <s> </s> <0x0A> ==== aaaa".split(),
            ]
        ),
        max_size=25,
    ).map("".join),
    min_size=1,
    max_size=8,
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, "doc_id bigint, text string", rows)
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_rows_preserved(result: DataFrame, rows, *overwritten_columns: str) -> None:
    """Assert that IDs and texts match ``rows`` and that pass-through columns are unchanged."""
    actual = result.toArrow().to_pylist()
    assert len(set(result.columns)) == len(result.columns)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(
        row[name] == "mine"
        for row in actual
        for name in {*CONFLICTING_COLUMNS} - {*overwritten_columns}
    )
