"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re

import numpy as np
import pytest
from corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from hypothesis import given, settings
from hypothesis import strategies as st
from support import make_df, get_physical_plan, collect_rows

from cabtrace.llm import queries
from cabtrace.llm.arrays import lengths_to_offsets
from cabtrace.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    remove_contamination,
)
from cabtrace.llm.fm_index import SENTINEL, FmIndex

ITEM_SCHEMA = "item_id bigint, text string"


def make_benchmark(spark, items):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        ITEM_SCHEMA,
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(
    texts, items, ngram_size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def extract_contamination_stats(rows: list[dict]) -> list[tuple]:
    return [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=90), min_size=1, max_size=5),
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_fm_index_matches_brute_force_search(sequences, patterns, sample_step):
    symbols = [
        symbol
        for sequence in [*sequences, *sequences, [1, 2, 3]]
        for symbol in (*sequence, SENTINEL)
    ]
    index = FmIndex(np.array(symbols, np.int32), sample_step)
    offsets = lengths_to_offsets([*map(len, patterns)])
    match_ranges = index.search(np.concatenate(patterns), offsets[:-1], offsets[1:])
    for pattern, match_range in zip(patterns, match_ranges.T):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(*match_range))) == (
            [] if SENTINEL in pattern else expected
        )


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(4),
        ContaminationConfig(4, shard_bytes=700, block_bytes=900, sample_step=3),
    ],
)
def test_hits_match_reference_regardless_of_shard_and_block_size(spark, search):
    rng = random.Random(1)
    items = [(i, generate_text(i, rng.randrange(3, 14), 7)) for i in range(8, 30)]
    items += [
        (1, "ONE!"),
        (2, None),
        (3, "..."),
        (None, "same line"),
        (9, "été 東京"),
        (40, items[0][1]),
    ]
    items += [(41, "ÉTÉ été"), (42, "s 12-345 O clock"), items[1]]
    texts = [
        generate_text(100 + i, rng.randrange(60), 7).replace("w3 ", "W3, ")
        for i in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(7, 4_000, 7), texts[0]]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), search
    )
    rows = collect_rows(result_df, "doc_id")
    assert extract_contamination_stats(rows) == reference_contamination(texts, items, 4)
    for text, row in zip(texts, rows):
        spans = (
            text.encode()[span["start"] : span["end"]].decode()
            for span in row["hit_spans"]
        )
        assert sum(len(plain_words(span)) for span in spans) == row["n_hit"]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        make_documents(spark, ["a b", "c d", "a b c d"])
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = find_contamination(
        docs_df, make_benchmark(spark, [(1, "b c"), (2, "d a")])
    )
    assert extract_contamination_stats(collect_rows(result_df, "doc_id")) == [
        (2, 0, []),
        (2, 0, []),
        (4, 2, ["1"]),
    ]


def test_remove_contamination_preserves_rows_and_columns(spark):
    leaked_text = generate_text(1, 12)
    schema = "doc_id bigint, Text string, n_hit string, `a.b` int, removed_spans int"
    texts = [
        f"before {leaked_text.upper()} after",
        f"before {leaked_text} after",
        leaked_text,
        "clean text",
        None,
    ]
    docs_df = make_df(
        spark,
        [{"Text": text, "n_hit": "own", "a.b": 3} for text in texts + texts[:1]],
        schema,
    )
    rows = collect_rows(
        remove_contamination(docs_df, make_benchmark(spark, [(1, leaked_text)]))
    )
    assert [row["text"] for row in rows] == [
        *["before after"] * 2,
        "",
        "clean text",
        None,
        "before after",
    ]
    assert [row["n_removed_words"] for row in rows] == [12, 12, 12, 0, 0, 12]
    assert all(
        (row["doc_id"], row["n_hit"], row["a.b"]) == (None, "own", 3) for row in rows
    )
    assert (
        find_contamination(
            docs_df, make_benchmark(spark, []), carry=docs_df.columns
        ).columns.count("n_hit")
        == 1
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert extract_contamination_stats(collect_rows(result_df)) == [(2, 0, [])]


def test_query_matches_reference_without_shuffle(spark, sample_dir):
    docs = collect_rows(queries.table(spark, sample_dir, "documents"), "doc_id")
    items = [
        tuple(row.values())
        for row in collect_rows(queries.table(spark, sample_dir, "benchmark"))
    ]
    expected = [
        (
            doc["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc, (n_words, n_hit, item_ids) in zip(
            docs, reference_contamination([doc["text"] for doc in docs], items)
        )
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert [
        tuple(row.values()) for row in collect_rows(result_df, "doc_id")
    ] == expected
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
