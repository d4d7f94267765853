"""Byte-level BPE tokenization, with merges applied to batches of documents.

Each task pre-tokenizes its documents into pieces and deduplicates them. An inverted index maps each
merge rank to the positions of its token pairs. Ranks are processed in ascending order; each step merges
all occurrences of a pair and indexes only the new adjacent pairs. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    concatenate,
    mix64,
    pack,
    reduce_segments,
    run_offsets,
    unpack,
)
from cabtrace.llm.batches import with_computed_columns, quoted
from cabtrace.llm.text import decode_utf8

# Pre-tokenization pattern used by GPT-2 and vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
# Batch size in bytes, large enough to amortize the merge loop's per-rank overhead.
_REPLAY_BYTES = 2**23
_PAIRS_AT_ONCE = 2**17


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its id, which is also its merge rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the ``carry`` columns and ``ids`` as little-endian 32-bit integers.

    Each match of ``pattern``, which must have no capturing groups, is encoded separately. There are no
    special tokens. Null or empty text produces no tokens. Rows are independent, so duplicate rows and null
    ids need no special handling. Output columns replace ``carry`` columns of the same name. Long texts are
    encoded whole, so memory use grows with text length. Empty input returns no rows.
    ``with_decoded`` adds the output of `decode` in the same pass, for round-trip validation.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        pretokenize = regex.compile(pattern).findall
        pieces = [
            pa.array(pretokenize(text), pa.binary()) for text in decode_utf8(texts)
        ]
        offsets = lengths_to_offsets([len(doc_pieces) for doc_pieces in pieces])
        distinct = pa.concat_arrays(pieces).dictionary_encode()
        del pieces
        ids = concatenate(
            broadcast_vocab.value.encode(distinct.dictionary), distinct.indices, offsets
        )
        return (
            [ids, _decode(broadcast_vocab.value.tokens, ids)] if with_decoded else [ids]
        )

    schema = "ids binary, decoded binary" if with_decoded else "ids binary"
    return with_computed_columns(
        docs, [quoted(text_col)], encode_batch, schema, carry, _REPLAY_BYTES
    )


def decode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "ids",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, returning the ``carry`` columns and the ``decoded`` bytes.

    Null input decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(_build_token_table(ranks))
    return with_computed_columns(
        df,
        [quoted(ids_col)],
        lambda packed_ids: [_decode(broadcast_tokens.value, packed_ids)],
        "decoded binary",
        carry,
    )


def _decode(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    ids, offsets = unpack(packed_ids, "<u4")
    if (
        ids.max(initial=0) >= len(tokens)
        or tokens.null_count
        and tokens.take(ids).null_count
    ):
        raise ValueError("an id is not in the vocabulary")
    return concatenate(tokens, ids, offsets)


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


class Vocabulary:
    """A BPE vocabulary with a hash table mapping each token pair to its merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = _build_token_table(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        # Flag tokens that are part of a lower-rank token. Creating one can enable a higher-priority merge.
        self._preempting = np.zeros(len(self.tokens), bool)
        self._preempting[left[merged < left]] = self._preempting[
            right[merged < right]
        ] = True

        self._keys = np.full(8 << len(merges).bit_length(), _NONE)
        self._merged = np.full(len(self._keys), _NONE, np.int32)
        keys = left << 32 | right
        for key, slot, rank in zip(
            keys.tolist(), self._slots(keys).tolist(), merged.tolist()
        ):
            while self._keys[slot] != _NONE:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._merged[slot] = key, rank

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return packed token ids for each piece. A piece in the vocabulary maps directly to its id."""
        data, offsets = unpack(pieces, np.uint8)
        tokens = self._byte_ids[data]
        piece_ids = pc.index_in(pieces, self.tokens).fill_null(_NONE).to_numpy()
        is_token = piece_ids != _NONE
        tokens[np.repeat(is_token, np.diff(offsets))] = _NONE
        tokens[offsets[:-1][is_token]] = piece_ids[is_token]
        self._replay(tokens, offsets)
        is_valid = tokens != _NONE
        counts = reduce_segments(np.add, is_valid, offsets, np.int32)
        return pack(
            tokens[is_valid].astype("<i4", copy=False), lengths_to_offsets(counts)
        )

    def _replay(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges in place. The merged token takes the left position; the right is set to `_NONE`."""
        # The extra last entry is a dummy slot for writes to a missing neighbour.
        next_pos, prev_pos = np.full((2, len(tokens) + 1), _NONE, np.int32)
        index = _PairIndex(len(tokens))
        has_next = tokens != _NONE
        has_next[offsets[1:] - 1] = False
        for start in range(0, len(tokens), _PAIRS_AT_ONCE):
            pair_starts = start + np.flatnonzero(
                has_next[start : start + _PAIRS_AT_ONCE]
            ).astype(np.int32)
            next_pos[pair_starts], prev_pos[pair_starts + 1] = (
                pair_starts + 1,
                pair_starts,
            )
            index.file(
                pair_starts,
                self._merge_of(tokens[pair_starts], tokens[pair_starts + 1]),
            )
        while index.ranks:
            rank, positions = index.take_lowest()
            if not len(positions):
                continue
            selected = _drop_overlapping_pairs(positions, next_pos)
            if self._preempting[rank] and self._is_preempted(
                rank, tokens, prev_pos[selected], next_pos[next_pos[selected]]
            ):
                leftmost = run_offsets(offsets.searchsorted(positions, "right"))[:-1]
                deferred = np.delete(positions, leftmost)
                index.file(deferred, np.full(len(deferred), rank))
                selected = positions[leftmost]
            positions = selected
            right_pos = next_pos[positions]
            tokens[positions], tokens[right_pos] = rank, _NONE
            index.rank_at[positions] = index.rank_at[right_pos] = _NONE
            next_pos[positions] = next_pos[right_pos]
            prev_pos[next_pos[positions]] = positions
            affected = np.concatenate(
                [prev_pos[positions], positions[next_pos[positions] != _NONE]]
            )
            affected = affected[affected != _NONE]
            index.file(
                affected, self._merge_of(tokens[affected], tokens[next_pos[affected]])
            )

    def _is_preempted(
        self, rank: int, tokens: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> bool:
        """Check if a merge would create a lower-rank pair that takes priority over its next occurrence."""
        left = np.append(tokens[left[left != _NONE]], rank)
        right = tokens[right[right != _NONE]]
        first_tokens = np.append(left, np.full(len(right), rank))
        second_tokens = np.append(np.full(len(left), rank), right)
        merged = self._merge_of(first_tokens, second_tokens)
        return bool(((merged != _NONE) & (merged < rank)).any())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys.view(np.uint64)).view(np.int64) & (len(self._keys) - 1)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _NONE))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _NONE)
            ]
        return self._merged[slots]


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped when popped."""

    def __init__(self, size: int) -> None:
        self.ranks: list[int] = []
        self.rank_at = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank in self._postings:
                self._postings[rank].append(positions[start:end])
            elif rank != _NONE:
                self._postings[rank] = [positions[start:end]]
                heapq.heappush(self.ranks, rank)

    def take_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.ranks)
        positions = np.concatenate(self._postings.pop(rank))
        positions = np.sort(positions[self.rank_at[positions] == rank])
        return rank, positions[run_offsets(positions)[:-1]]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs (as in "aaaa")."""
    overlapping = next_pos[positions[:-1]] == positions[1:]
    if not overlapping.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.append(False, overlapping), 0, indices)
    )
    return positions[(indices - run_start) % 2 == 0]
