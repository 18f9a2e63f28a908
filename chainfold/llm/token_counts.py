"""Count tokens per document without storing the token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainfold.llm.batches import with_computed_columns
from chainfold.llm.pieces import TOKEN_BATCH_BYTES, load_shared_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = TOKEN_BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (matching the tokenizer library's count).

    No BOS or EOS token is added, and special tokens in the text get the library's default handling.
    An Arrow function reads the texts in batches of about ``batch_bytes``, splits them at guaranteed
    token boundaries, encodes the distinct pieces in calls that are also balanced by byte size, and
    returns only the lengths. A very long text therefore costs no more per byte than a short one.
    With a SentencePiece model, text without spaces is split at line breaks and between ideographs.

    Null text is treated as empty and has no tokens. Rows are counted independently: duplicate rows
    get the same result, and empty input produces empty output.
    """
    encoder = load_shared_encoder(docs.sparkSession, tokenizer_path)

    def compute_lengths(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return pc.binary_length(texts), np.diff(encoder.get()(texts).offsets())

    return with_computed_columns(
        docs,
        compute_lengths,
        "n_bytes bigint, n_tokens bigint",
        batch_bytes=batch_bytes,
    )
