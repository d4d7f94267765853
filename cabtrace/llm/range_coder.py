"""Adaptive context-mixing range coder for a single block of token ids.

A block is split into lanes. Each lane has its own arithmetic coder, and all lanes advance in lockstep
under a shared model, so each step is a few vectorized operations over thousands of ids. The model is
reset for every block and updated after each step, identically in the encoder and the decoder.

Block layout (little-endian): the header below; the block's distinct ids, delta-encoded and deflated;
the number of 32-bit words in each lane; the words themselves; and a CRC-32 of all preceding bytes.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabtrace.llm.arrays import lengths_to_offsets, gather

# Magic bytes, number of ids, number of lanes, compressed alphabet size in bytes, CRC-32 of the raw ids.
_HEADER = struct.Struct("<4sQIII")
_MAGIC = b"CMR1"

_MIN_LANE_IDS, _MAX_LANES = 256, 8192
_WEIGHT_BITS = 10
_ORDER_2_SLOTS, _CONTEXT_FACTOR = 2**17, 40_503
_MAX_ALPHABET = 2**20
_REFRESH_STEPS = 16

# Each context entry packs one predicted symbol with its confidence in the low three bits.
_CONFIDENCE_LEVELS = 8
_NUM_STATES = 2 * _CONFIDENCE_LEVELS**2

_WORD_BITS = np.uint64(32)
_WORD_LIMIT = np.uint64(2**32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MajorityVotePredictor:
    """Predicts the next symbol for each context using a streaming majority vote."""

    def __init__(self, n_contexts: int, n_lanes: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)
        self.contexts = np.zeros(n_lanes, np.intp)

    def look(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted symbol and its confidence for each lane."""
        entries = gather(self._table, self.contexts)
        self._guesses, self._confidences = entries >> 3, entries.astype(np.int8) & 7
        return self._guesses, self._confidences

    def learn(self, observed: np.ndarray, next_contexts: np.ndarray) -> None:
        """Increment the confidence on a hit. On a miss, decrement it, or replace the prediction if it is zero.

        When lanes share a context, the last lane's update overwrites the others.
        """
        predictions = self._guesses + (self._confidences == 0) * (
            observed - self._guesses
        )
        confidences = (
            self._confidences + 2 * (self._guesses == observed).view(np.int8) - 1
        )
        self._table[self.contexts] = predictions << 3 | confidences.clip(
            0, _CONFIDENCE_LEVELS - 1
        )
        self.contexts = next_contexts


class _ContextMixingModel:
    """Mixes order-2, order-1 and order-0 predictions of the next id.

    Orders 2 and 1 each predict a single id, while order 0 is a frequency distribution. The three mixing
    weights are learned per state, defined by the two confidences and whether the two predictions agree.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self.spread_bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.total_bits = np.uint64(self.spread_bits + _WEIGHT_BITS)
        self._order_1 = _MajorityVotePredictor(alphabet_size, n_lanes)
        self._order_2 = _MajorityVotePredictor(_ORDER_2_SLOTS, n_lanes)
        self._entry_counts = np.zeros(alphabet_size + 1, np.int64)
        self._choice_counts = np.tile([1, 1, 4], _NUM_STATES)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Compute each lane's two predicted symbols and the offset of its state's three mixing weights."""
        self.guess_1, confidence_1 = self._order_1.look()
        self.guess_2, confidence_2 = self._order_2.look()
        state = (
            16 * confidence_2
            + 2 * confidence_1
            + (self.guess_1 == self.guess_2).view(np.int8)
        )
        self.first_choice = 3 * state.astype(np.int16)

    def interval(
        self, symbols: np.ndarray, escape_2: np.ndarray, escape_1: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's coding interval, given its order-2 and order-1 escapes."""
        choices = (
            self.first_choice + (escape_2.view(np.int8) + escape_1.view(np.int8))
        ).astype(np.intp)
        # Entry 0 covers the full frequency range and is used for correctly predicted symbols.
        entries = ((symbols + 1) * escape_1).astype(np.intp)
        weights = gather(self.weights, choices)
        self._pending.append((entries, choices))
        starts = gather(self.choice_starts, choices) + weights * gather(
            self._symbol_starts, entries
        )
        return starts.view(np.uint64), (
            weights * gather(self._symbol_sizes, entries)
        ).view(np.uint64)

    def symbol_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Look up the order-0 symbol for each cumulative frequency."""
        if self._symbol_table is None:
            sizes = self._symbol_sizes[1:]
            self._symbol_table = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        return self._symbol_table.take(cum_freqs, mode="clip")

    def learn(self, symbols: np.ndarray) -> None:
        last_symbols = symbols.astype(np.intp)
        self._order_2.learn(
            symbols,
            (self._order_1.contexts * _CONTEXT_FACTOR + last_symbols)
            & (_ORDER_2_SLOTS - 1),
        )
        self._order_1.learn(symbols, last_symbols)
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps in (1, 2, 4, 8):
            entries, choices = map(np.concatenate, zip(*self._pending))
            self._entry_counts += np.bincount(
                entries, minlength=len(self._entry_counts)
            )
            self._choice_counts += (
                np.bincount(choices, minlength=3 * _NUM_STATES)
                - self._choice_counts // 8
            )
            self._pending = []
            self._refresh()

    def _refresh(self) -> None:
        weights = _normalize_counts(
            self._choice_counts.reshape(_NUM_STATES, 3), 1 << _WEIGHT_BITS
        )
        self.weights = weights.ravel()
        self.choice_starts = (
            weights.cumsum(axis=1) - weights
        ).ravel() << self.spread_bits
        sizes = _normalize_counts(
            2 * self._entry_counts[None, 1:] + 1, 1 << self.spread_bits
        )[0]
        self._symbol_sizes = np.append(1 << self.spread_bits, sizes)
        self._symbol_starts = np.append(0, lengths_to_offsets(sizes)[:-1])
        self._symbol_table = None


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale each row of counts to approximately proportional positive integers that sum to ``total``."""
    cumulative = counts.cumsum(axis=1)
    return (
        np.diff(
            cumulative * (total - counts.shape[1]) // cumulative[:, -1:],
            axis=1,
            prepend=0,
        )
        + 1
    )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids with at most 2 ** 20 distinct values."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet = np.sort(pa.array(ids).unique().to_numpy())
    if len(alphabet) > _MAX_ALPHABET:
        raise ValueError(f"a block may have {_MAX_ALPHABET} distinct ids")
    n_lanes = min(_MAX_LANES, len(ids) // _MIN_LANE_IDS + 1)
    n_steps = -(-len(ids) // n_lanes)
    word_counts, words = _encode_lanes(
        _iter_symbol_rows(ids, alphabet, n_lanes, n_steps),
        n_lanes,
        max(1, len(alphabet)),
    )
    alphabet_bytes = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4").tobytes())
    header = _HEADER.pack(
        _MAGIC, len(ids), n_lanes, len(alphabet_bytes), zlib.crc32(ids)
    )
    body = (
        header
        + alphabet_bytes
        + word_counts.astype("<u4").tobytes()
        + words.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises `CorruptBlockError` if the block is corrupt."""
    body = memoryview(block)[:-4]
    if body[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
        raise CorruptBlockError("the block does not match its checksum")
    _, n_ids, n_lanes, n_alphabet_bytes, checksum = _HEADER.unpack_from(body)
    alphabet = np.frombuffer(
        zlib.decompress(body[_HEADER.size :][:n_alphabet_bytes]), "<u4"
    ).cumsum(dtype="<u4")
    # Copy because the words may not be aligned in the source buffer.
    word_counts, words = np.split(
        np.frombuffer(body[_HEADER.size + n_alphabet_bytes :], "<u4").copy(), [n_lanes]
    )
    decoded = np.empty((n_lanes, -(-n_ids // n_lanes)), "<u4")
    for column, symbols in zip(
        decoded.T, _decode_lanes(word_counts, words, max(1, len(alphabet)))
    ):
        column[:] = gather(alphabet, symbols)
    ids = decoded.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _iter_symbol_rows(
    ids: np.ndarray, alphabet: np.ndarray, n_lanes: int, n_steps: int
) -> Iterator[np.ndarray]:
    """Yield the alphabet index of every lane's id at each step, padding the lanes with the last id."""
    lane_starts = np.arange(n_lanes) * n_steps
    id_to_symbol = None
    if alphabet.max(initial=0) < _MAX_ALPHABET:
        id_to_symbol = np.zeros(alphabet.max(initial=0) + 1, np.int32)
        id_to_symbol[alphabet] = np.arange(len(alphabet))
    for step in range(n_steps):
        row = ids.take(lane_starts + step, mode="clip")
        yield (
            alphabet.searchsorted(row).astype(np.int32)
            if id_to_symbol is None
            else gather(id_to_symbol, row)
        )


def _encode_lanes(
    symbol_rows: Iterator[np.ndarray], n_lanes: int, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the symbols and return the word count per lane and the words concatenated in lane order."""
    model = _ContextMixingModel(alphabet_size, n_lanes)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)
    emitted_lanes, emitted_lows = [], []

    def renormalize(lanes: np.ndarray) -> None:
        emitted_lanes.append(lanes.astype(np.uint16))
        emitted_lows.append(gather(low, lanes))
        low[lanes], width[lanes] = (
            emitted_lows[-1] << _WORD_BITS,
            gather(width, lanes) << _WORD_BITS,
        )

    for symbols in symbol_rows:
        model.predict()
        escape_2 = symbols != model.guess_2
        starts, sizes = model.interval(
            symbols, escape_2, escape_2 & (symbols != model.guess_1)
        )
        width >>= model.total_bits
        starts *= width
        low += starts
        width *= sizes
        renormalize(np.flatnonzero(width < _WORD_LIMIT))
        model.learn(symbols)
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    lane_indices = np.concatenate(emitted_lanes)
    lows = gather(np.concatenate(emitted_lows), np.argsort(lane_indices, kind="stable"))
    words = (lows >> _WORD_BITS).astype(np.uint32)
    # A lower bound below its value after the previous shift has overflowed. Carry into the previous word and
    # propagate through words that wrap around. A lane's final shift leaves zero, so carries never cross lanes.
    carry_indices = np.flatnonzero(lows[1:] < lows[:-1] << _WORD_BITS)
    while len(carry_indices):
        words[carry_indices] += np.uint32(1)
        carry_indices = carry_indices[words[carry_indices] == 0] - 1
    return np.bincount(lane_indices), words


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield the decoded symbols for each step indefinitely; the caller decides when to stop."""
    n_lanes = len(word_counts)
    model = _ContextMixingModel(alphabet_size, n_lanes)
    cursors = lengths_to_offsets(word_counts)[:-1] + 2
    offset = words[cursors - 2].astype(np.uint64) << _WORD_BITS | words[cursors - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    while True:
        model.predict()
        width >>= model.total_bits
        cum_freqs = (offset // width).view(np.int64)
        order_0_choice = (model.first_choice + 2).astype(np.intp)
        order_0_offset = cum_freqs - gather(model.choice_starts, order_0_choice)
        escape_2 = cum_freqs >= gather(model.choice_starts, order_0_choice - 1)
        escape_1 = order_0_offset >= 0
        order_0_symbols = model.symbol_at(
            (order_0_offset / gather(model.weights, order_0_choice)).astype(np.intp)
        )
        symbols = model.guess_2 + escape_2 * (model.guess_1 - model.guess_2)
        symbols += escape_1 * (order_0_symbols - model.guess_1)
        starts, sizes = model.interval(symbols, escape_2, escape_1)
        offset -= starts * width
        width *= sizes
        refill_lanes = np.flatnonzero(width < _WORD_LIMIT)
        positions = gather(cursors, refill_lanes)
        offset[refill_lanes] = gather(offset, refill_lanes) << _WORD_BITS | gather(
            words, positions
        )
        cursors[refill_lanes], width[refill_lanes] = (
            positions + 1,
            gather(width, refill_lanes) << _WORD_BITS,
        )
        model.learn(symbols)
        yield symbols
