"""Document-level text statistics for quality filtering in any space-delimited language."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from slopefit.llm.words import (
    Words,
    gram_hashes,
    ragged_range,
    run_starts,
    slice_by_size,
    to_utf8_bytes,
)

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = [ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION]
_BYTE_CLASSES = {
    "upper_case": list(string.ascii_uppercase.encode()),
    "digits": list(string.digits.encode()),
    "punctuation": list(_PROSE_PUNCTUATION.encode()),
    "symbols": _SYMBOLS,
    "beyond_ascii": list(range(128, 256)),
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "byte_entropy",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
)

# A slice has far fewer than 2**16 texts, so a text index and a 48-bit hash pack into 64 bits.
_HASH_BITS = 48


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate occurrences, in total and for its most frequent hash."""
    keys = np.sort(
        text_idx.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    )
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    dup_text_idx = (duplicates >> _HASH_BITS).astype(np.int64)
    first_idx = run_starts(duplicates)
    max_repeats = np.zeros(n, np.int64)
    np.maximum.at(
        max_repeats, dup_text_idx[first_idx], np.diff(first_idx, append=len(duplicates))
    )
    return np.bincount(dup_text_idx, minlength=n), max_repeats


def _compute_statistics(texts: Sequence[bytes]) -> np.ndarray:
    n, words = len(texts), Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_idx, positions = ragged_range(words.counts)
    n_words = np.maximum(words.counts, 1)
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, n) / n_words

    n_repeats, max_repeats = _count_repeats(text_idx, hashes, n)
    is_trigram = positions[2:] >= 2
    ratios = [
        *(
            byte_freqs[:, byte_values].sum(axis=1)
            for byte_values in _BYTE_CLASSES.values()
        ),
        mean_per_word(lengths <= 3),
        mean_per_word(lengths > 20),
        mean_per_word(np.isin(words.data[words.ends - 1], _SYMBOLS)),
        mean_per_word((hashes == np.roll(hashes, 1)) & (positions > 0)),
        n_repeats / n_words,
        max_repeats / n_words,
        _count_repeats(text_idx[2:][is_trigram], gram_hashes(hashes, 3)[is_trigram], n)[
            0
        ]
        / n_words,
    ]
    sizes = [
        words.counts,
        mean_per_word(lengths),
        words.counts / (counts[:, ord("\n")] + 1),
    ]
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    return np.column_stack([*np.log1p(sizes), entropy, *np.sqrt(ratios)])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with log1p applied to sizes and sqrt to ratios.

    These transforms spread out small values that a kernel would otherwise fail to distinguish.
    """
    chunks = [
        _compute_statistics(to_utf8_bytes(texts[rows])) for rows in slice_by_size(texts)
    ]
    return np.concatenate([np.empty((0, len(STATISTICS))), *chunks])
