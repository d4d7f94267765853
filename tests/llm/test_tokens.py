"""Test BPE, the range coder, the token store and packing using reference libraries and round trips."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from support import make_df, collect_rows
from tokenizers import Tokenizer

from cabtrace.llm import bpe, queries, range_coder, token_store
from cabtrace.llm.tokenizing import TextEncoder, WordEncoder

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder():
    """Share one encoder across test cases so that cache hits are also exercised."""
    return queries.load_word_encoder()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))


def reference_bpe(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(texts, tokenizer_file=queries.WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sample_texts(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def test_bpe_query_matches_tiktoken(spark, sample_dir, ranks):
    reference = reference_bpe(ranks)
    for row, text in zip(
        collect_rows(queries.bpe_round_trip(spark, sample_dir), "doc_id"),
        sample_texts(sample_dir),
        strict=True,
    ):
        ids = reference.encode_ordinary(text)
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(serialize_token_ids(ids)).hexdigest(),
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_bpe_handles_edge_case_rows(spark, ranks):
    code_point_text = "".join(
        f"{chr(code_point)}a{chr(code_point)} {chr(code_point)}1"
        for code_point in range(0x500)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        code_point_text,
        "one",
        "internationalisation " * 420_000,
    ]
    docs = make_documents(spark, [*texts, (None, "no id")]).withColumns(
        {"ids": lit(0), "c0": col("text")}
    )
    encoded = bpe.encode(docs, ranks, carry=["c0", "ids"])
    assert encoded.columns == ["c0", "ids"]
    rows = collect_rows(bpe.decode(encoded, ranks, carry=encoded.columns))
    reference = reference_bpe(ranks)
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row["ids"] == serialize_token_ids(
            reference.encode_ordinary(row["c0"] or "")
        )
        assert row["decoded"] == (row["c0"] or "").encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=8),
)
def test_merges_match_tiktoken_when_tokens_rank_before_their_substrings(tokens, pieces):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + index for index, token in enumerate(tokens)
    }
    actual = (
        bpe.Vocabulary(ranks).encode(pa.array(pieces, pa.large_binary())).to_pylist()
    )
    assert actual == [
        serialize_token_ids(reference_bpe(ranks).encode_ordinary(piece))
        for piece in pieces
    ]


def test_decode_rejects_unknown_token_ids(spark):
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        bpe.decode(
            make_df(spark, [{"ids": serialize_token_ids([256])}], "ids binary"),
            BYTE_RANKS,
            carry=[],
        ).collect()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 7, 2**32 - 1]) | st.integers(0, 2**32 - 1), max_size=600
    ),
    st.integers(1, 9),
)
def test_blocks_round_trip(ids, repeats):
    block = range_coder.encode_block(np.array(ids * repeats))
    assert range_coder.decode_block(block).tolist() == ids * repeats


def test_large_high_cardinality_block_round_trips():
    ids = np.random.default_rng(0).integers(0, 200_000, 500_000)
    assert np.array_equal(range_coder.decode_block(range_coder.encode_block(ids)), ids)


@pytest.mark.parametrize("order", [1, 2])
def test_context_model_compresses_markov_sequences(order):
    rng, ids = random.Random(order), [0, 1]
    transitions = defaultdict(lambda: rng.randrange(64))
    for _ in range(200_000):
        ids.append(
            rng.randrange(64)
            if rng.random() < 0.05
            else transitions[tuple(ids[-order:])]
        )
    assert 8 * len(range_coder.encode_block(np.array(ids))) / len(ids) < 2.5


@pytest.mark.parametrize("place", [0, 10, 30, -20, -1])
def test_decode_block_detects_corruption(place):
    block = bytearray(range_coder.encode_block(np.arange(1_000) % 37))
    block[place] ^= 1
    with pytest.raises(range_coder.CorruptBlockError):
        range_coder.decode_block(bytes(block))


def test_token_store_query_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_ids(sample_texts(sample_dir))
    starts = accumulate(map(len, expected), initial=0)
    actual = [
        tuple(row.values())
        for row in collect_rows(queries.stored_tokens(spark, sample_dir), "doc_id")
    ]
    assert actual == [
        (n, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for n, (ids, start) in enumerate(zip(expected, starts))
    ]


@pytest.mark.parametrize(
    "name, kind",
    [(queries.WORD_TOKENIZER_FILE, WordEncoder), ("byte_bpe_50k.json", TextEncoder)],
)
def test_token_store_round_trips_edge_cases_across_blocks(spark, tmp_path, name, kind):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(40))]
    docs = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    encoder = kind(queries.tokenizer_path(name))
    token_store.write_tokens(
        make_documents(spark, docs), str(tmp_path), encoder, 1, block_bytes=2_000
    )
    rows = collect_rows(token_store.read_tokens(spark, str(tmp_path)), "start")
    expected = reference_token_ids([text for _, text in docs], name)
    assert [(row["doc_id"], row["ids"]) for row in rows] == [
        (doc[0], serialize_token_ids(ids)) for doc, ids in zip(docs, expected)
    ]
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert spark.read.parquet(f"{tmp_path}/blocks").count() > 5


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("aZé.,'s1 \n<|>\u0301\u2003J\u030cΣÄßÿ÷", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_word_encoder_handles_latin_characters_next_to_each_character_class(
    encoder, tokenizer
):
    characters = list(map(chr, range(0x250)))
    texts = [
        " ".join(
            f"{neighbour}{char}{neighbour} {char}{char}{neighbour}"
            for char in characters
        )
        for neighbour in "aÉ7!'"
    ]
    ids, offsets = encoder.encode(pa.array(texts), 1)
    for token_ids, text in zip(np.split(ids, offsets[1:-1]), texts, strict=True):
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_text_exceeding_slice_size_is_not_truncated(spark, tmp_path, encoder):
    phrase = f"{generate_text(1, 50)} "
    repeats = 4_000
    token_store.write_tokens(
        make_documents(spark, [phrase * repeats]), str(tmp_path), encoder, 1
    )
    (row,) = collect_rows(token_store.read_tokens(spark, str(tmp_path)))
    assert row["ids"] == serialize_token_ids(
        reference_token_ids([phrase])[0][:-1] * repeats + [1]
    )


def test_token_store_handles_empty_input(spark, tmp_path):
    token_store.write_tokens(
        make_documents(spark, []), str(tmp_path), queries.load_word_encoder(), 1
    )
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0


def assert_valid_packing(rows, capacity, exempt_sources=()):
    bins = defaultdict(list)
    for row in rows:
        bins[row["bin_id"]].append(row)
    assert all(row["n_tokens"] == 0 for row in bins.pop(None, []))
    for bin_rows in bins.values():
        bin_rows.sort(key=lambda row: row["bin_offset"])
        *offsets, total = accumulate((row["n_tokens"] for row in bin_rows), initial=0)
        assert [(row["bin_offset"], row["bin_tokens"]) for row in bin_rows] == [
            (offset, total) for offset in offsets
        ]
        assert total <= capacity
        for name in ("source", "cluster_id"):
            labels = [
                row[name]
                for row in bin_rows
                if row[name] not in (None, *exempt_sources)
            ]
            assert len(labels) == len(set(labels))
    return sum(row["n_tokens"] for row in rows) / (capacity * len(bins))


def reference_best_fit(items: list[dict], capacity: int) -> int:
    """Return the bin count for brute-force best-fit decreasing. Tie-breaking may differ from the packer's."""
    bins = []
    for item in sorted(items, key=lambda row: -row["n_tokens"]):
        labels = {
            (name, item[name])
            for name in ("source", "cluster_id")
            if item[name] is not None
        }
        candidates = [
            bin_
            for bin_ in bins
            if bin_[0] >= item["n_tokens"] and not bin_[1] & labels
        ]
        if not candidates:
            bins.append([capacity, set()])
        best_bin = min(candidates, key=lambda bin_: bin_[0], default=bins[-1])
        best_bin[:] = best_bin[0] - item["n_tokens"], best_bin[1] | labels
    return len(bins)
