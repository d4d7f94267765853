"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    concatenate,
    pack,
    ranges,
    split_points,
    unpack,
)
from cabtrace.llm.batches import SLICE_BYTES
from cabtrace.llm.text import TextBatch, decode_utf8

_PIECES_PER_CALL = 512
_MAX_CACHE_BYTES = 2**24
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())

# Byte classes. Words containing an _UNSURE byte fall back to the full tokenizer pipeline.
_UNSURE, _LETTER, _DIGIT, _MARK, _END = range(5)
_BYTE_CLASSES = bytes(
    _LETTER * (character in string.ascii_letters)
    + _DIGIT * (character in string.digits)
    # An apostrophe may begin a contraction, and a pipe may be part of a special token.
    + _MARK * (character in string.punctuation and character not in "'|")
    + _END * (character == "\n")
    for character in map(chr, range(256))
)
# In UTF-8, this lead byte plus a continuation byte encodes a Latin-1 letter, except for the multiplication
# and division signs. As in ASCII, setting one bit converts uppercase to lowercase.
_LATIN_LEAD = 0xC3
_LATIN_SIGN = 0xB7
_SHARP_S = 0x9F
_CASE_BIT = 0x20


class TextEncoder:
    """Encodes whole texts, without padding, truncation or added special tokens."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(
        self, column: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``eos_token_id`` to each text. Nulls count as empty."""
        sequences = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decode_utf8(column)
        )
        return unpack(
            _pack_token_ids([*token_ids, eos_token_id] for token_ids in sequences),
            "<u4",
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


class WordEncoder(TextEncoder):
    """A much faster `TextEncoder` with identical output for CLIP-style tokenizers, which lowercase, drop
    whitespace, split letters from punctuation, and run byte-level BPE with an end-of-word suffix.

    A *plain* word (Latin letters, digits and ASCII punctuation) is pre-tokenized into the lowercase pieces
    that the library would pass to BPE. Any other word is a single piece and uses the full tokenizer pipeline.
    Each distinct piece is encoded once and cached. Broadcast the encoder so that workers reuse the cache
    across tasks.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        if not json.loads(self._definition)["model"].get("end_of_word_suffix"):
            raise ValueError(f"the tokenizer in {path} does not mark the ends of words")
        self._known = self._known_ids = _EMPTY_BINARY_ARRAY

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray]:
        """A BPE-only tokenizer and a mask of the token ids that end a word."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        tokens = (
            bpe_tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        suffix = bpe_tokenizer.model.end_of_word_suffix
        return bpe_tokenizer, np.fromiter(
            (token.endswith(suffix) for token in tokens), bool
        )

    def encode(
        self, column: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        word_chunks = [_EMPTY_BINARY_ARRAY]
        word_counts = []
        byte_lengths = pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(split_points(byte_lengths, SLICE_BYTES)):
            texts = TextBatch(column[start:end])
            word_chunks.append(texts.values(texts.words))
            word_counts += np.diff(texts.words.bounds).tolist()
        words = pa.concat_arrays(word_chunks).dictionary_encode()
        offsets = lengths_to_offsets(word_counts)
        del word_chunks
        token_lookup = pa.concat_arrays(
            [self._ids_of(words.dictionary), _pack_token_ids([[eos_token_id]])]
        )
        lookup_indices = np.insert(
            words.indices.to_numpy(), offsets[1:], len(token_lookup) - 1
        )
        return unpack(
            concatenate(
                token_lookup, lookup_indices, offsets + np.arange(len(offsets))
            ),
            "<u4",
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids by concatenating the ids of its pieces."""
        pieces, offsets = _pre_tokenize(words)
        dict_encoded = pieces.dictionary_encode()
        return concatenate(
            self._look_up(dict_encoded.dictionary), dict_encoded.indices, offsets
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct pieces, encoding any cache misses."""
        piece_indices = (
            pc.index_in(self._known, pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[piece_indices] = np.arange(len(piece_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        _, is_plain = _classify_bytes(TextBatch(pieces.take(misses)))

        cached_pieces = [self._known]
        cached_ids = [self._known_ids]
        for indices, encode in (
            (misses[is_plain], self._by_model),
            (misses[~is_plain], self._in_full),
        ):
            cache_indices[indices] = sum(map(len, cached_pieces)) + np.arange(
                len(indices)
            )
            cached_pieces.append(new_pieces := pieces.take(indices))
            cached_ids += [
                encode(new_pieces[i : i + _PIECES_PER_CALL])
                for i in range(0, len(new_pieces), _PIECES_PER_CALL)
            ]
        self._known, self._known_ids = pa.concat_arrays(
            cached_pieces
        ), pa.concat_arrays(cached_ids)
        token_ids = self._known_ids.take(cache_indices[:-1])
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict everything except this batch's pieces, which should include the frequent ones.
            self._known, self._known_ids = pieces, token_ids
        return token_ids

    def _by_model(self, words: pa.Array) -> pa.Array:
        bpe_tokenizer, is_word_end = self._bare_model
        (encoding,) = bpe_tokenizer.encode_batch_fast(
            [TextBatch(words).data.tobytes().decode()], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, "<u4")
        return pack(token_ids, np.append(0, np.flatnonzero(is_word_end[token_ids]) + 1))

    def _in_full(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            decode_utf8(words), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pack(np.array(encoding.ids, "<u4"), lengths_to_offsets(token_counts))


def _pack_token_ids(sequences: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [np.array(token_ids, "<u4").tobytes() for token_ids in sequences],
        pa.large_binary(),
    )


def _pre_tokenize(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into pieces and return them with per-word offsets.

    Plain words are split into runs of letters, runs of punctuation and single digits.
    """
    texts = TextBatch(words)
    byte_classes, is_plain = _classify_bytes(texts)
    fallback_indices = np.flatnonzero(~is_plain)
    byte_classes[
        ranges(
            texts.bounds[fallback_indices], np.diff(texts.bounds)[fallback_indices] - 1
        )
    ] = _UNSURE
    needs_case_bit = (byte_classes == _LETTER) & (texts.data < _SHARP_S)
    texts.data |= needs_case_bit.view(np.uint8) * np.uint8(_CASE_BIT)

    starts = np.flatnonzero(
        np.append(True, byte_classes[1:] != byte_classes[:-1])[: len(byte_classes)]
        | (byte_classes == _DIGIT)
    )
    piece_indices = np.flatnonzero(byte_classes[starts] != _END)
    pieces = pack(texts.data, np.append(starts, len(byte_classes))).take(piece_indices)
    return pieces, np.searchsorted(starts[piece_indices], texts.bounds)


def _classify_bytes(words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each byte and a mask of plain words (those with no ``_UNSURE`` bytes)."""
    byte_classes = np.frombuffer(
        bytearray(words.data).translate(_BYTE_CLASSES), np.uint8
    )
    lead_positions = np.flatnonzero(words.data == _LATIN_LEAD)
    next_bytes = words.data[lead_positions + 1]
    lead_positions = lead_positions[
        (next_bytes >> 6 == 0b10) & (next_bytes | _CASE_BIT != _LATIN_SIGN)
    ]
    byte_classes[lead_positions] = byte_classes[lead_positions + 1] = _LETTER
    is_plain = np.ones(len(words), bool)
    is_plain[
        np.searchsorted(words.bounds, np.flatnonzero(byte_classes == _UNSURE), "right")
        - 1
    ] = False
    return byte_classes, is_plain
