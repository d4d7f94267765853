"""Vectorized word splitting, line splitting and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabtrace.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    pack,
    pack_rows,
    ranges,
    reduce_segments,
    unpack,
)

# Regular expression matching one word, valid in both Spark and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_INVERSE_GOLDEN_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch. The slice ``bounds[i]:bounds[i + 1]`` selects the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """A contiguous buffer of UTF-8 texts, each followed by a line feed. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, fold_case: bool = False) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(empty.type).fill_null(empty), empty, line_feed
        )
        data, self.bounds = unpack(terminated, np.uint8)
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = self._padded[:-8]
        if fold_case:
            self.data |= (self.data - np.uint8(ord("A")) < 26).view(np.uint8) << 5

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    @cached_property
    def words(self) -> Spans:
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return self._spans(boundaries[0::2], boundaries[1::2])

    @cached_property
    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    @cached_property
    def line_words(self) -> np.ndarray:
        """Offsets into ``words`` that delimit each line."""
        return np.searchsorted(
            self.words.starts, np.append(self.lines.starts, len(self.data))
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """Per-word hashes: XXH3 for eight or more bytes, otherwise a collision-free mix of bytes and length."""
        starts, ends = self.words.starts, self.words.ends
        lengths = ends - starts
        hashes = mix64(
            self.read(starts, lengths) | lengths.view(np.uint64) << np.uint64(56)
        )
        long_indices = np.flatnonzero(lengths >= 8)
        long_words = self.values(
            self._spans(starts[long_indices], ends[long_indices])
        ).to_numpy(zero_copy_only=False)
        hashes[long_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
        )
        return hashes

    def values(self, spans: Spans) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.full(2 * len(spans.starts) + 1, len(self.data))
        offsets[:-1:2], offsets[1::2] = spans.starts, spans.ends
        return pack(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a fast 64-bit hash of each range. Collisions can be crafted, so a match does not prove equality."""
        lengths = ends - starts
        sums = mix64(self.read(starts, lengths))
        long_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * ranges(np.ones_like(chunk_counts), chunk_counts)
        positions = np.repeat(starts[long_indices], chunk_counts) + chunk_offsets
        chunks = self.read(
            positions, np.repeat(ends[long_indices], chunk_counts) - positions
        )
        chunk_hashes = mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA)
        sums[long_indices] += reduce_segments(
            np.add, chunk_hashes, lengths_to_offsets(chunk_counts), np.uint64
        )
        return mix64(sums + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each short slice of ``hashes``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_GOLDEN_GAMMA))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def shingle_sets(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    word_counts: np.ndarray,
    shingle_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each word sequence, and the offsets of those sets.

    A sequence shorter than ``shingle_size`` yields one shingle, and an empty sequence yields an empty set.
    """
    return _build_shingle_sets(
        partial(rolling_hashes, word_hashes), starts, word_counts, shingle_size
    )


def _build_shingle_sets(
    encode_shingles: Callable[[np.ndarray, np.ndarray], np.ndarray],
    starts: np.ndarray,
    word_counts: np.ndarray,
    shingle_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build sets as in `shingle_sets`. ``encode_shingles`` maps each first word index and length to an integer."""
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = encode_shingles(
        ranges(starts, shingle_counts),
        np.repeat(np.minimum(word_counts, shingle_size), shingle_counts),
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    segment_ids = offsets_to_segment_ids(offsets)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def exact_shingle_sets(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build `shingle_sets` for whole texts using dictionary codes instead of hashes, ignoring ASCII case.

    Within a batch, two shingles share a code only if they have the same words.
    """
    texts = TextBatch(column, fold_case=True)
    codes = texts.values(texts.words).dictionary_encode().indices.to_numpy()
    offsets = texts.words.bounds

    def encode_shingles(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        word_codes = [
            (codes.take(starts + i, mode="clip") + 1) * (i < lengths)
            for i in range(shingle_size)
        ]
        return (
            pack_rows(np.column_stack(word_codes))
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    return _build_shingle_sets(
        encode_shingles, offsets[:-1], np.diff(offsets), shingle_size
    )


def decode_utf8(column: pa.Array) -> list[str]:
    """Decode to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(raw or b"").decode(errors="replace") for raw in values]
