"""Test the deduplication operators against brute-force all-pairs reference implementations."""

import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    reference_connected_components,
    generate_text,
    shingles_of,
    reference_similarity_components,
    split_words,
)
from pyspark.sql.functions import col, lit
from support import make_df, collect_rows

from cabtrace.llm import linking, queries, set_sketch, similarity
from cabtrace.llm.arrays import GOLDEN_GAMMA, mix64
from cabtrace.llm.embedding_dedup import find_near_duplicate_vectors
from cabtrace.llm.line_dedup import chunk_lines, remove_repeated_lines
from cabtrace.llm.near_dedup import drop_near_duplicates, near_duplicates
from cabtrace.llm.projection_trees import ForestConfig
from cabtrace.llm.similarity import SimilarityConfig
from cabtrace.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from cabtrace.llm.text import TextBatch
from cabtrace.operators.joins import BROADCAST_LIMIT_SETTING
from cabtrace.session import session_settings

CONFLICTING_COLUMNS = [
    "start",
    "end",
    "text_key",
    "node",
    "cuts",
    "column_0",
    "c0",
    "kept",
    "a.b",
]


def with_conflicting_columns(docs):
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_texts(result):
    return [row["text"] for row in collect_rows(result, "doc_id")]


def assert_matches_all_pairs(result, texts):
    shingles = dict(enumerate(map(shingles_of, texts)))
    component_ids = reference_similarity_components(shingles)
    expected = [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]
    assert [tuple(row.values()) for row in collect_rows(result, "doc_id")] == expected


def sketch_of(*sets):
    """Build one sketch per integer set, hashing the elements first as is done for shingles."""
    bounds = np.cumsum([0, *map(len, sets)])
    return set_sketch.build_sketches(
        mix64(np.concatenate(sets).astype(np.uint64)), bounds, 1024
    )


def test_merged_sketches_equal_sketch_of_union():
    a, b, union, empty = sketch_of(
        np.arange(3), np.arange(2, 5_000), np.arange(5_000), np.arange(0)
    )
    assert np.array_equal(set_sketch.merge(a, b), union) and not empty.any()


@pytest.mark.parametrize(
    "left, right, shared",
    [(10, 10, 5), (700, 700, 600), (300, 3_000, 300), (900, 900, 0)],
)
def test_likelihood_estimate_approximates_jaccard_similarity(left, right, shared):
    sketches = sketch_of(np.arange(left), np.arange(right) + left - shared)
    pair = (sketches[:1], sketches[1:], np.array([left]), np.array([right]))
    expected = shared / (left + right - shared)
    assert set_sketch.estimate_jaccard(*pair)[0] == pytest.approx(expected, abs=0.04)
    assert set_sketch.may_reach(*pair, 0.75)[0] == (expected >= 0.75)


def test_lsh_banding_meets_target_recall():
    bands, rows = SimilarityConfig().banding
    assert (1 - 0.75**rows) ** bands <= 1e-5 < (1 - 0.75**rows) ** (
        bands - 1
    ) and bands * rows <= 128


def test_near_duplicate_query(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_matches_all_pairs(queries.near_duplicate_documents(spark, sample_dir), texts)


def test_threshold_is_exact_and_edge_case_texts_are_not_linked(spark):
    def first_words(seed, count):
        return " ".join(generate_text(seed, 200).split()[:count])

    pairs = [
        first_words(seed, count)
        for seed, shorter in enumerate((79, 78))
        for count in (104, shorter)
    ]
    texts = [
        *pairs,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "Two WORDS",
        "two\twords",
        "É",
        "é",
    ]
    result = near_duplicates(with_conflicting_columns(make_documents(spark, texts)))
    assert_matches_all_pairs(result, texts)
    assert [row["component_id"] for row in collect_rows(result, "doc_id")[:4]] == [
        0,
        0,
        2,
        3,
    ]


def test_similarity_compares_words_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        TextBatch,
        "word_hashes",
        property(lambda self: np.ones(len(self.words.starts), np.uint64)),
    )
    column = pa.array(
        [generate_text(1, 60), generate_text(2, 60), generate_text(1, 60).upper()]
    )
    is_similar = similarity._compare_sets(
        SimilarityConfig(), pa.record_batch({"cell": [0] * 3, "content": column})
    )
    assert is_similar(np.array([0, 0]), np.array([1, 2])).tolist() == [False, True]
    batch = TextBatch(column, fold_case=True)
    _, digests, _ = similarity.build_sketch_columns(
        batch, batch.bounds[:-1], batch.bounds[1:], *np.ones((2, 3, 1))
    )
    assert digests[0] == digests[2] != digests[1]


def test_groups_larger_than_tile_keep_all_links_with_broadcast_disabled(spark):
    base = generate_text(1, 120)
    chain = generate_text(2, 400).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(120)] + [
        base.upper()
    ] * 50
    texts += [" ".join(chain[n : n + 100]) for n in range(0, 300, 12)]
    texts += [
        apply_random_edits(apply_random_edits(base, 999, 5), seed, 1)
        for seed in range(10)
    ]
    random.Random(0).shuffle(texts)
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result = near_duplicates(
            make_documents(spark, texts),
            SimilarityConfig(tile_sketches=16, tile_bytes=30_000),
        )
    assert_matches_all_pairs(result, texts)


def test_cell_sizes_stay_bounded_for_chained_documents_and_large_clusters(
    spark, monkeypatch
):
    # A 16-word shift gives a Jaccard similarity of 0.72; a 14-word shift gives 0.754.
    starts = accumulate(random.Random(1).choices([16, 14], [3, 1], k=3_000))
    texts = [" ".join(f"w{n}" for n in range(start, start + 104)) for start in starts]
    base = generate_text(1, 200)
    texts += [f"{base} {n}" for n in range(1_000)] + [apply_random_edits(base, 0, 7)]
    cell_sizes = []
    original_map_cells = linking.map_cells

    def map_cells_spy(cells, *args):
        if "content" in cells.columns:
            cell_sizes.extend(
                row["count"] for row in cells.groupBy("cell").count().collect()
            )
        return original_map_cells(cells, *args)

    monkeypatch.setattr(linking, "map_cells", map_cells_spy)
    actual = [
        row["component_id"]
        for row in collect_rows(near_duplicates(make_documents(spark, texts)), "doc_id")
    ]
    component_ids = reference_similarity_components(
        {n: shingles_of(texts[n]) for n in (*range(3_001), 4_000)}
    )
    assert actual == [component_ids.get(n, 3_000) for n in range(len(texts))]
    assert max(cell_sizes) < 400 and sum(
        size * size for size in cell_sizes
    ) < 400 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b = generate_text(1, 80), generate_text(2, 80)
    rows = [
        (5, a),
        (5, a),
        (7, apply_random_edits(a, 0, 1)),
        (7, b),
        (None, a),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated, "doc_id")
    ] == [(5, a), (7, b), *rows[5:], (None, a)]


@pytest.mark.parametrize(
    "operator", [near_duplicates, remove_repeated_lines, remove_repeated_passages]
)
def test_empty_tables(spark, operator):
    assert operator(make_documents(spark, [])).count() == 0


def split_into_chunks(text):
    batch = TextBatch(pa.array([text], pa.string()))
    return [
        (start, batch.data[start:end].tobytes())
        for start, end in zip(*chunk_lines(batch, 2, 1, 2))
    ]


def test_chunks_cover_text_and_are_shift_resistant():
    text = "\n".join(generate_text(seed, 4) for seed in range(300))
    chunks, shifted = (
        [chunk for _, chunk in split_into_chunks(doc)]
        for doc in (text, f"one more line\n{text}")
    )
    assert b"\n".join(chunks).decode() == text and all(
        b"\n" in chunk for chunk in chunks
    )
    assert len(chunks) > 80 and chunks[2:] == shifted[2 - len(chunks) :]


def test_chunk_boundaries_match_reference_rolling_hash():
    rng = random.Random(5)
    lines = [rng.choice(["", "same", "same", generate_text(n, 3)]) for n in range(400)]
    batch = TextBatch(pa.array(lines))
    line_hashes = batch.hashes(batch.bounds[:-1], batch.bounds[1:] - 1).tolist()
    sums = [
        line_hashes[0],
        *(
            (prev + int(GOLDEN_GAMMA) * curr) % 2**64
            for prev, curr in pairwise(line_hashes)
        ),
    ]
    rolling = mix64(np.array(sums, np.uint64)).tolist()
    local_minima = {
        n + 1
        for n in range(1, len(lines) - 2)
        if rolling[n - 1] > rolling[n] < rolling[n + 1]
    }
    ties = {n + 1 for n in range(len(lines) - 1) if rolling[n] == rolling[n + 1]}
    parts = (
        lines[start:end]
        for start, end in pairwise(sorted({0, len(lines)} | local_minima | ties))
    )
    expected = ["\n".join(part).encode() for part in parts if sum(map(bool, part)) >= 2]
    assert [chunk for _, chunk in split_into_chunks("\n".join(lines))] == expected


def test_line_dedup_query_removes_exactly_the_repeated_chunks_and_windows(
    spark, sample_dir
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    seen, first_occurrences, n_changed = set(), {}, 0
    for text, row in zip(
        texts,
        collect_rows(queries.deduplicated_lines(spark, sample_dir), "doc_id"),
        strict=True,
    ):
        removed = set()
        for start, chunk in split_into_chunks(text):
            start_line = text.encode()[:start].count(b"\n")
            removed.update(
                range(start_line, start_line + chunk.count(b"\n") + 1)
                if chunk in seen
                else ()
            )
            seen.add(chunk)
        lines = text.split("\n")
        for first, last in pairwise(
            n for n, line in enumerate(lines) if split_words(line)
        ):
            first_doc_id, end = first_occurrences.setdefault(
                tuple(lines[first : last + 1]), (row["doc_id"], last)
            )
            removed.update(
                n
                for n in range(first, last + 1)
                if first_doc_id < row["doc_id"] or n > end
            )
        assert row["text"] == "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        )
        assert row["n_removed_words"] == len(split_words(text)) - len(
            split_words(row["text"])
        )
        n_changed += bool(removed)
    assert n_changed > 50


def test_removes_repeated_short_footer_regardless_of_body(spark):
    bodies = [
        "\n".join(generate_text(100 * n + line, 6) for line in range(1 + n % 7))
        for n in range(60)
    ]
    footers = ["first of two\nsecond of two", "above a gap\n\nbelow a gap"]
    texts = [f"{body}\n{footers[n % 2]}" for n, body in enumerate(bodies)]
    single_line_match = "own line\nsecond of two\nanother own line"
    result = remove_repeated_lines(make_documents(spark, [*texts, single_line_match]))
    assert collect_texts(result) == [*texts[:2], *bodies[2:], single_line_match]


def test_deduplicates_identical_line_runs_of_any_length(spark):
    def repeat_line(count):
        return "\n".join(["again and again"] * count)

    assert all(
        chunk.count(b"\n") < 5
        for _, chunk in split_into_chunks(f"top\n{repeat_line(100)}\nbottom")
    )
    texts = [
        f"top\n{repeat_line(100)}\nbottom",
        f"head\n{repeat_line(41)}\nfoot",
        repeat_line(35),
        repeat_line(2),
        repeat_line(1),
    ]
    result = remove_repeated_lines(make_documents(spark, texts))
    assert collect_texts(result) == [
        f"top\n{repeat_line(2)}\nbottom",
        "head\nfoot",
        "",
        "",
        repeat_line(1),
    ]


def test_chunks_with_colliding_hashes_are_compared_by_bytes(spark):
    # Construct a hash collision: both chunks have the same first two hash terms, in swapped order.
    position_offset = (8 * 0x9E3779B97F4A7C15) % 2**64
    first = int.from_bytes(b"a\nbcdefg", "little")
    second = int.from_bytes(b"hijklmno", "little")
    swapped = ((second + position_offset) % 2**64, (first - position_offset) % 2**64)
    raw = [
        b"".join(part.to_bytes(8, "little") for part in parts) + b"\nlast line"
        for parts in ((first, second), swapped)
    ]
    batch = TextBatch(pa.array(raw))
    assert len(set(batch.hashes(batch.bounds[:-1], batch.bounds[1:] - 1))) == 1
    docs = make_df(
        spark,
        [{"doc_id": n, "text": text} for n, text in enumerate([*raw, raw[1]])],
        "doc_id bigint, text binary",
    )
    result = remove_repeated_lines(
        docs.withColumn("text", col("text").cast("string")), radius=5
    )
    assert [
        row[0]
        for row in result.orderBy("doc_id").select(col("text").cast("binary")).collect()
    ] == [*raw, b""]


@pytest.mark.parametrize(
    "remove, same_lines", [(remove_repeated_lines, 2), (remove_repeated_passages, 25)]
)
def test_span_removal_handles_edge_case_rows(spark, remove, same_lines):
    block = "\n".join(generate_text(seed, 30) for seed in range(3))
    rows = [
        (-2, block),
        (-2, block),
        (-1, block),
        (-1, "other text"),
        *enumerate(EDGE_CASE_TEXTS),
        (None, block),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "removed_spans", lit(7)
    )
    result = remove(docs)
    assert result.columns == [*docs.columns, "n_removed_words"]
    actual = collect_rows(result, "doc_id", "text")
    expected_edge_cases = [*EDGE_CASE_TEXTS[:-1], "same line\n" * same_lines]
    assert [row["text"] for row in actual] == [
        block,
        block,
        "",
        "other text",
        *expected_edge_cases,
        block,
    ]
    assert actual[2]["removed_spans"] == [{"start": 0, "end": len(block)}]
    assert actual[2]["n_removed_words"] == 90
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_removes_repeated_passages_at_any_position(spark):
    paragraph = generate_text(1, 120)
    passage = generate_text(2, 50)
    short = generate_text(3, 49)
    filler = [generate_text(100 + n, 70) for n in range(12)]
    edited_words = paragraph.split()
    edited_words[40], edited_words[80] = "two", "edits"
    multiline = passage.replace(" ", "\n", 7)
    cases = [
        (f"{filler[0]}\n{paragraph}\n{filler[1]} {passage}\n{short}",) * 2,
        (
            f"{filler[2]}\n{' '.join(edited_words)}\n{filler[3]}",
            f"{filler[2]}\n{filler[3]}",
        ),
        (f"{filler[4]} {passage.upper()} {filler[5]}", f"{filler[4]} {filler[5]}"),
        (f"{multiline}\n{filler[6]}", filler[6]),
        (f"{filler[7]} {passage}\n{filler[8]}", f"{filler[7]}\n{filler[8]}"),
        (f"{filler[9]}\n{short}",) * 2,
        (f"{filler[10]}\n{filler[11]}\n{filler[10]}", f"{filler[10]}\n{filler[11]}"),
    ]
    result = remove_repeated_passages(
        make_documents(spark, [text for text, _ in cases])
    )
    assert collect_texts(result) == [text for _, text in cases]


def test_removes_passages_repeated_within_a_document(spark):
    passage = generate_text(1, 50)
    short = generate_text(2, 49)
    multiline = generate_text(3, 60).replace(" ", "\n", 20)
    filler = [generate_text(100 + n, 70) for n in range(7)]
    cases = [
        (
            f"{filler[0]} {passage} {filler[1]} {passage.upper()} {filler[2]}",
            f"{filler[0]} {passage} {filler[1]} {filler[2]}",
        ),
        (f"{multiline}\n{filler[3]}\n{multiline}", f"{multiline}\n{filler[3]}"),
        (f"{filler[4]} {short} {filler[5]} {short} {filler[6]}",) * 2,
        (" ".join(["echo"] * 500), " ".join(["echo"] * 50)),
    ]
    result = remove_repeated_passages(
        make_documents(spark, [text for text, _ in cases])
    )
    assert collect_texts(result) == [text for _, text in cases]


def test_passage_query_removes_exactly_the_repeated_paragraphs_and_windows(
    spark, sample_dir
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    paragraphs = {}
    removed_by_doc = [set() for _ in texts]
    seen = set()
    for n, text in enumerate(texts):
        start = 0
        for line in text.split("\n"):
            if (count := len(split_words(line))) >= 50:
                paragraphs[n, start, count] = shingles_of(line)
            start += count
        words = split_words(text.encode().lower().decode())
        windows = [hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)]
        removed_by_doc[n].update(
            pos + k
            for pos, window in enumerate(windows)
            if window in seen
            for k in range(50)
        )
        seen.update(windows)
        first_positions = {}
        for pos, window in enumerate(windows):
            removed_by_doc[n].update(
                range(max(pos, first_positions.setdefault(window, pos) + 50), pos + 50)
            )
    for (n, start, count), component_id in reference_similarity_components(
        paragraphs
    ).items():
        removed_by_doc[n].update(
            range(start, start + count) if component_id != (n, start, count) else ()
        )
    rows = collect_rows(queries.deduplicated_passages(spark, sample_dir), "doc_id")
    for text, row, removed in zip(texts, rows, removed_by_doc, strict=True):
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert (row["n_removed_words"], row["has_repeat"]) == (
            len(removed),
            bool(removed),
        )


def vectors(spark, rows):
    return make_df(
        spark,
        [{"vec_id": n, "embedding": v} for n, v in rows],
        "vec_id bigint, embedding array<double>",
    )


def cosine_adjacency_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def test_vector_links_and_components_with_oversized_leaves(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[
        np.append(np.zeros(150, int), rng.integers(40, size=350))
    ]
    matrix = centres + rng.normal(size=centres.shape) * rng.uniform(0.05, 0.5, (500, 1))
    matrix = rng.permutation(np.vstack([matrix, matrix[[0] * 30]]))
    forest = ForestConfig(leaf_size=32, recall=1 - 1e-9, tile_size=40)
    rows = collect_rows(
        find_near_duplicate_vectors(
            vectors(spark, enumerate(matrix.tolist())), forest=forest
        ),
        "vec_id",
    )
    adjacency = cosine_adjacency_matrix(matrix)
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert [tuple(row.values()) for row in rows] == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_recall_of_pairs_just_above_the_threshold(spark):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(2_000, 64, 2)))[0]
    matrix = np.vstack([axes[..., 0], axes @ [0.9001, math.sqrt(1 - 0.9001**2)]])
    actual = [
        row["n_links"]
        for row in collect_rows(
            find_near_duplicate_vectors(vectors(spark, enumerate(matrix.tolist()))),
            "vec_id",
        )
    ]
    expected = cosine_adjacency_matrix(matrix).sum(axis=1)
    assert (actual <= expected).all() and sum(actual) >= 0.99 * expected.sum()


def generate_similar_vector_pairs(n_pairs, cosine=0.9001):
    """Generate unit vectors with mean cosine similarity 0.7; rows i and i + n_pairs have similarity `cosine`."""
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(n_pairs, 63, 2)))[0]
    residual_cosine = (cosine - 0.7) / 0.3
    residuals = np.vstack(
        [axes[..., 0], axes @ [residual_cosine, math.sqrt(1 - residual_cosine**2)]]
    )
    return np.column_stack(
        [np.full(len(residuals), math.sqrt(0.7)), math.sqrt(0.3) * residuals]
    )


def test_trees_partition_anisotropic_vectors():
    candidate_ratios = []
    for count in (20_000, 80_000):
        unit_vectors = generate_similar_vector_pairs(count // 2)
        trees = ForestConfig().fit(unit_vectors[:2048], count, 0.9)
        leaves = (trees.leaves(unit_vectors, tree)[1] for tree in range(trees.count))
        leaf_sizes = np.concatenate(
            [np.unique(leaf_ids, return_counts=True)[1] for leaf_ids in leaves]
        )
        candidate_ratios.append(leaf_sizes @ (leaf_sizes - 1) / (count * (count - 1)))
        assert leaf_sizes.max() < count / 20
    assert candidate_ratios[1] < 0.7 * candidate_ratios[0] and candidate_ratios[1] < 0.5


def test_recall_on_anisotropic_vectors_is_independent_of_pass_count(spark):
    matrix = generate_similar_vector_pairs(1_500)
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    single_pass, multi_pass = (
        collect_rows(
            find_near_duplicate_vectors(
                embeddings, forest=ForestConfig(sample_size=500, trees_per_pass=n)
            ),
            "vec_id",
        )
        for n in (1_000, 4)
    )
    actual = [row["n_links"] for row in single_pass]
    expected = cosine_adjacency_matrix(matrix).sum(axis=1)
    assert (
        single_pass == multi_pass
        and (actual <= expected).all()
        and sum(actual) >= 0.99 * expected.sum()
    )


def test_fitted_trees_preserve_recall_with_shifted_centre():
    unit_vectors = generate_similar_vector_pairs(2_000)
    trees = ForestConfig().fit(unit_vectors[:2048], 200_000, 0.9)
    matched_pairs = set()
    for tree in range(trees.count):
        left, right = (
            set(zip(*trees.leaves(half, tree))) for half in np.split(unit_vectors, 2)
        )
        matched_pairs.update(row for row, _ in left & right)
    assert trees.centre[0] > 0.8 and len(matched_pairs) >= 0.99 * 2_000


def test_hyperplanes_are_not_centred_on_dominant_near_duplicate_cluster():
    sample = 1 + np.random.default_rng(4).normal(scale=1e-3, size=(500, 16))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    trees = ForestConfig().fit(sample, 100_000, 0.9)
    assert trees.count < 30 and not trees.centre.any()


def test_cosine_threshold_is_inclusive(spark):
    rows = [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1 - 1e-12, -1.0, -1.0, -1.0]]
    actual = collect_rows(
        find_near_duplicate_vectors(vectors(spark, enumerate(rows)), 0.5), "vec_id"
    )
    assert [(row["n_links"], row["component_id"]) for row in actual] == [
        (1, 0),
        (1, 0),
        (0, 2),
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
        (23, [-1.0, -1.0]),
    ]
    embeddings = vectors(
        spark, [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 1.0])]
    ).withColumn("node", lit("x"))
    actual = [
        tuple(row.values())
        for row in collect_rows(find_near_duplicate_vectors(embeddings), "vec_id")
    ]
    linked_rows = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert actual == [
        *((n, 0, n, True) for n in range(12)),
        *linked_rows,
        (22, 0, 22, True),
        (23, 0, 23, True),
        (None, 0, None, True),
    ]
    assert find_near_duplicate_vectors(embeddings.limit(0)).count() == 0


def test_embedding_query_with_injected_near_duplicates(spark, sample_dir, tmp_path):
    original = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    noise = np.random.default_rng(2).normal(
        scale=0.2 * original.std(), size=original[:60].shape
    )
    matrix = np.vstack([original, original[np.arange(60) % 25] + noise])
    vectors(spark, enumerate(matrix.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = collect_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path)), "vec_id"
    )
    adjacency = cosine_adjacency_matrix(matrix)
    component_ids = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert (
        adjacency.any()
        and [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    )
    assert [row["component_id"] for row in rows] == list(component_ids.values())


def test_repeated_passages_report_detection_method(spark):
    paragraph = generate_text(1, 90)
    quote = generate_text(2, 60)
    edited = paragraph.replace(paragraph.split()[45], "changed")
    prefix = generate_text(3, 100) + " "
    texts = [
        paragraph,
        edited,
        f"{quote} {generate_text(4, 100)}",
        prefix + quote,
        None,
        generate_text(5, 80),
    ]
    covered = {}
    for span in collect_rows(
        find_repeated_passages(with_conflicting_columns(make_documents(spark, texts)))
    ):
        offsets = covered.setdefault((span["doc_id"], span["found_by"]), set())
        offsets.update(range(span["start"], span["end"]))
    assert covered == {
        (1, "paragraph"): set(range(len(edited))),
        (3, "window"): set(range(len(prefix), len(prefix + quote))),
    }
