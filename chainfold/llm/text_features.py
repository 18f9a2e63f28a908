"""Language-independent surface features of whole texts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chainfold.llm.batches import BATCH_BYTES, flat_bytes
from chainfold.llm.words import TextSegments

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes": b"\"'`",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_=~-",
    "symbols": b"#*$%&@^+",
    "unusual_punctuation": string.punctuation.encode().translate(None, b".,;:'\"()-"),
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    *_BYTE_CLASSES,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per text, all zeros for an empty text.

    Size features are log-scaled. The rest are square roots of fractions, to spread out small values.
    """
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    trigrams, _ = words.triples()
    max_word_frequency = np.zeros(len(texts), np.int32)
    np.maximum.at(max_word_frequency, words.owners, words.frequencies())
    n_words = np.maximum(words.total(), 1)
    n_lines = np.maximum(lines.total(), 1)
    sizes = (words.total(), words.total(words.sizes) / n_words, words.total() / n_lines)
    fractions = (
        words.total(words.sizes <= 3) / n_words,
        words.distinct() / n_words,
        max_word_frequency / n_words,
        words.total(np.diff(words.ids, prepend=np.int32(-1)) == 0) / n_words,
        (trigrams.total() - trigrams.distinct()) / n_words,
        (lines.total() - lines.distinct()) / n_lines,
        *_byte_class_fractions(texts).T,
    )
    return np.column_stack([*np.log1p(sizes), *np.sqrt(fractions)])


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    counts = np.zeros((len(texts), len(_BYTE_CLASSES)))
    for text_counts, (start, end) in zip(counts, pairwise(offsets.tolist())):
        # bincount casts each byte to 64 bits, so process long texts in chunks to limit memory use.
        for pos in range(start, end, BATCH_BYTES):
            text_counts += _BYTE_CLASS_MASKS @ np.bincount(
                data[pos : min(pos + BATCH_BYTES, end)], minlength=256
            )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]
