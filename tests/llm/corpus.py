"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

from support import make_df

from cabtrace.llm.text import WORD_PATTERN

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nblank lines\n\n",
    "It's 12,345 o'clock — ÉTÉ e\u0301te\u0301 İ ǅ 東京 🙂"
    "\u00a0no\u2003break\x85\x1c\x00 <|endoftext|> <|ENDOFTEXT|>.",
    "a" * 30_001,
    " " * 5_000 + "=" * 5_001 + "ha" * 4_000,
    "same line\n" * 300,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) tuples."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        DOCUMENT_SCHEMA,
    ).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def reference_similarity_components(sets: dict) -> dict:
    """Find connected components at Jaccard similarity >= 0.75 by comparing all pairs of overlapping sets."""
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for member in members:
            inverted_index[member].append(key)
    candidate_pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    )
    return reference_connected_components(sets, edges)
