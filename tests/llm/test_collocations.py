"""Test collocation mining against a brute-force n-gram count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import EDGE_CASE_TEXTS
from support import make_df, collect_rows

from cabtrace.llm import collocations, pair_tiles, queries
from cabtrace.llm.collocations import mine_collocations
from cabtrace.llm.phrase_counts import PhraseCountConfig

SCHEMA = "text string, lang string, phrase int, count string"


def reference_collocations(
    docs: list[dict], min_count: int = 30, top_k: int = 2_000
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for doc in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (doc["text"] or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            phrases = (
                words[start : start + size]
                for size in range(1, 5)
                for start in range(len(words) - size + 1)
            )
            counts_by_lang["und" if doc["lang"] is None else doc["lang"]].update(
                map(tuple, phrases)
            )
    rows = []
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (p, p[i:j])
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
        )
        subsumed = {
            subphrase
            for parent, subphrase in subphrase_pairs
            if subphrase != parent and 100 * counts[parent] >= 80 * counts[subphrase]
        }
        scored = []
        for p in candidates - subsumed:
            score, k = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (
                    " ".join(p),
                    counts[p],
                    counts[p[:k]],
                    counts[p[k:]],
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return rows


def collect_ranked_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_rows(df.drop("k"), "lang", "rank")]


@pytest.mark.parametrize("side_bits", [1, 4, 8])
@pytest.mark.parametrize("size", [0, 1, 40_000])
def test_dense_and_sparse_tiles_count_every_pair(side_bits, size):
    left, right = np.random.default_rng(size).zipf(1.15, (2, size))
    actual = [
        array.tolist() for array in pair_tiles.count_pairs(left, right, side_bits)
    ]
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert sorted(zip(zip(*actual[:2]), actual[2])) == sorted(expected.items())


def test_only_tiles_with_many_pairs_are_dense():
    rows, columns = np.array([[2] * 50 + [2, 0], [1] * 50 + [0, 1]])
    tiles, slots = pair_tiles._find_dense_tiles(rows, columns, 3, 10)
    assert tiles.tolist() == [7] and slots.tolist() == [0] * 50 + [-1, -1]


def test_handles_edge_case_rows_ties_and_non_broadcast_ids(spark):
    rng = random.Random(3)
    words = [
        "A",
        "b",
        "é",
        "É",
        "￿",
        "🙂",
        "x" * 70,
        "new york",
        "salt and\tpepper",
        "no.",
        "a\x0cb",
        "\x00",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(90)]
    texts += [*EDGE_CASE_TEXTS, "la " * 3_000, *["one two three four five"] * 4]
    docs = [
        {"text": text, "lang": rng.choice(["en", "", None, "und", "a b"])}
        for text in texts
    ] * 2
    config = PhraseCountConfig(
        min_count=4, shard_bytes=2_000, side_bits=2, broadcast_keys=9
    )
    result_df = mine_collocations(
        make_df(spark, docs, SCHEMA).repartition(3), 60, counting=config
    )
    assert collect_ranked_rows(result_df) == reference_collocations(docs, 4, 60)


def test_scores_stay_exact_beyond_64_bits(spark):
    count, max_int64 = 2**62 - 1, 2**63 - 1
    phrase = {"count": count, "heads": [max_int64, count], "tails": [count, max_int64]}
    df = make_df(
        spark, [phrase], "count bigint, heads array<bigint>, tails array<bigint>"
    )
    (weakest_split,) = df.selectExpr(collocations._WEAKEST_SPLIT_SQL).first()
    assert weakest_split.score == 2_000_000 * count // (2 * max_int64) == 499_999


def test_empty_corpus_without_lang_column_returns_no_rows(spark):
    empty_df = make_df(spark, [], "text string")
    assert (
        mine_collocations(
            empty_df, counting=PhraseCountConfig(max_words=2), lang=None
        ).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir):
    expected = reference_collocations(
        collect_rows(queries.table(spark, sample_dir, "documents"))
    )
    result_df = queries.top_collocations(spark, sample_dir)
    assert collect_ranked_rows(result_df) == expected and {
        row[2].count(" ") for row in expected
    } == {1, 2, 3}
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
