"""Word tokenization and hashing for a few megabytes of UTF-8 text at a time within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Hashing takes about 25 bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes. Nulls become empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about a megabyte each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts(np.cumsum(sizes + _BYTES_PER_ROW) // _SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a hash for each n-gram of consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return _mix_bits(ngram_hashes)


class Words:
    """A batch of texts, tokenized as in `split_words` and stored in flat arrays.

    Word w is `data[starts[w]:ends[w]]`. Text t has `counts[t]` words, starting at word `firsts[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        offsets = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that depends on all of its bytes and nothing else."""
        lengths = self.ends - self.starts
        word_idx, chunk_idx = ragged_range((lengths + 7) // 8)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        remaining = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
        chunks = uint64_view[self.starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            _mix_bits(_mix_bits(chunks) + remaining * _GOLDEN_GAMMA),
            np.flatnonzero(chunk_idx == 0),
        )
