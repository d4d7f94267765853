"""Deduplicate long passages using MinHash LSH on paragraphs and hashed sliding windows.

Each long paragraph gets a MinHash signature. Candidates that share an LSH band are verified by exact
Jaccard similarity and clustered into connected components. Only the first paragraph of each is kept.

Paragraph matching misses passages that start mid-paragraph or span several short paragraphs, so a second
pass compares sliding word windows by 64-bit hash. A window's *anchor* is its minimum n-gram hash, so
identical windows have identical anchors. Consecutive windows with the same anchor form a *block*.
Only blocks are shuffled for the full corpus. A block that appears in an earlier document is removed
entirely, and individual windows are compared only where different blocks share an anchor. Duplicates
within a document are detected during the scan and need no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cabtrace.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)
from cabtrace.llm.batches import Columns, map_slices
from cabtrace.llm.similarity import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    build_sketch_columns,
    with_canonical_span,
)
from cabtrace.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_SCHEMA,
    remove_spans,
    select_keyed_texts_with_id,
    locate,
    with_content,
)
from cabtrace.llm.text import TextBatch, rolling_hashes, shingle_sets
from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import materialize, materialize_keys, release

PARAGRAPH_SIMILARITY = SimilarityConfig(miss=1e-4)

_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]
_POSITION_COLUMNS = ["doc_id", "start"]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove long duplicate passages from ``text``, preserving all rows and columns of ``docs``.

    A paragraph (one line) of at least ``min_words`` words is removed if its connected component has an
    earlier paragraph, ordered by ``doc_id`` and offset. Any ``min_words`` consecutive words are removed if
    they also appear in a document with a lower id, or earlier in the same text. If a duplicate overlaps
    the first occurrence, only the words after that occurrence are removed. Matching ignores ASCII case.

    Adds ``removed_spans`` and ``n_removed_words``, replacing existing columns with those names. Rows with
    null or empty text or a null id are unchanged, and copies tied on id and offset are all kept.
    A fully duplicated document is returned with empty text. Each text is loaded in full, so memory use
    grows with its length. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    paragraph_spans = find_duplicate_paragraphs(docs, min_words, similarity)
    window_spans = find_duplicate_windows(docs, min_words)
    result = remove_spans(docs, paragraph_spans.union(window_spans))
    release(paragraph_spans, window_spans)
    return result


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return the byte ranges that `remove_repeated_passages` would remove.

    ``found_by`` identifies the pass: ``paragraph`` or ``window``. Ranges may overlap, and a passage found
    by both passes is listed for each. Ranges reference their source row by ``doc_id`` and ``text_key`` and
    are deduplicated across repeated rows. Unaffected rows have no ranges, and no other columns are read.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    paragraph_spans = find_duplicate_paragraphs(docs, min_words, similarity).withColumn(
        "found_by", lit("paragraph")
    )
    window_spans = find_duplicate_windows(docs, min_words).withColumn(
        "found_by", lit("window")
    )
    return paragraph_spans.union(window_spans).distinct()


def find_duplicate_paragraphs(
    docs: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return materialized spans of long paragraphs that are not the first in their connected component."""
    num_permutations = similarity.values

    def compute_sketches(
        doc_ids: pa.Array, text_keys: pa.Array, column: pa.Array
    ) -> Columns:
        texts = TextBatch(column, fold_case=True)
        word_counts = np.diff(texts.line_words)
        long_lines = np.flatnonzero(word_counts >= min_words)
        shingles, offsets = shingle_sets(
            texts.word_hashes,
            texts.line_words[long_lines],
            word_counts[long_lines],
            similarity.shingle_words,
        )
        byte_ranges = texts.lines.starts[long_lines], texts.lines.ends[long_lines]
        sketch_columns = build_sketch_columns(
            texts,
            *byte_ranges,
            np.diff(offsets),
            compute_minhashes(shingles, offsets, num_permutations),
        )
        return *locate(doc_ids, text_keys, texts, *byte_ranges), *sketch_columns

    sketches = materialize(
        map_slices(select_keyed_texts_with_id(docs), compute_sketches, SKETCH_SCHEMA),
        "paragraphs",
    )
    duplicates = with_canonical_span(docs, sketches, similarity).filter(
        struct(*_POSITION_COLUMNS) > col("first")
    )
    spans = materialize_keys(duplicates.select(*_SPAN_COLUMNS), "later")
    release(sketches)
    return spans


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute a MinHash signature for each non-empty set, keeping the low 16 bits of each minimum."""
    coefficients = mix64(
        np.arange(1, 2 * num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    multipliers, increments = coefficients.astype(np.uint32).reshape(2, -1)
    shingles32 = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    signatures = np.empty((num_permutations, len(offsets) - 1), np.uint16)
    for row, multiplier, increment in zip(signatures, multipliers | 1, increments):
        np.multiply(shingles32, multiplier, out=permuted)
        permuted += increment
        row[:] = np.minimum.reduceat(permuted, offsets[:-1])
    return signatures.T


def find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return materialized spans covering word windows seen under a lower ``doc_id`` or earlier in the same text."""

    def extract_blocks(
        doc_ids: pa.Array, text_keys: pa.Array, column: pa.Array
    ) -> Columns:
        texts = TextBatch(column, fold_case=True)
        text_indices, window_starts, anchors = _fingerprint_windows(texts, window_size)
        block_offsets = run_offsets(anchors + text_indices.view(np.uint64))
        block_starts = window_starts[block_offsets[:-1]]
        word_counts = np.diff(block_offsets) + window_size - 1
        hashes = anchors[block_offsets[:-1]], rolling_hashes(
            texts.word_hashes, block_starts, word_counts
        )
        # Append intra-document duplicates after the blocks, as spans with null hashes.
        starts, ends = np.hstack(
            [
                (block_starts, block_starts + word_counts),
                _find_intra_document_repeats(
                    texts, text_indices, window_starts, window_size
                ),
            ]
        )
        spans = locate(
            doc_ids,
            text_keys,
            texts,
            texts.words.starts[starts],
            texts.words.ends[ends - 1],
        )
        padding = pa.nulls(len(starts) - len(block_starts), pa.int64())
        return *spans, *(
            pa.concat_arrays([pa.array(values.view(np.int64)), padding])
            for values in hashes
        )

    def extract_windows(
        doc_ids: pa.Array, text_keys: pa.Array, span_starts: pa.Array, content: pa.Array
    ) -> Columns:
        texts = TextBatch(content, fold_case=True)
        word_offsets = texts.words.bounds
        window_starts = ranges(
            word_offsets[:-1], np.diff(word_offsets) - window_size + 1
        )
        text_indices = offsets_to_segment_ids(word_offsets)[window_starts]
        shift = span_starts.to_numpy()[text_indices] - texts.bounds[text_indices]
        starts = texts.words.starts[window_starts] + shift
        ends = texts.words.ends[window_starts + window_size - 1] + shift
        hashes = rolling_hashes(texts.word_hashes, window_starts, window_size).view(
            np.int64
        )
        return (
            doc_ids.take(text_indices),
            text_keys.take(text_indices),
            starts,
            ends,
            hashes,
        )

    extracted_spans = materialize(
        map_slices(
            select_keyed_texts_with_id(docs),
            extract_blocks,
            f"{SPAN_SCHEMA}, anchor bigint, block bigint",
        ),
        "blocks",
    )
    intra_doc_spans = materialize_keys(
        extracted_spans.filter("anchor IS NULL").select(*_SPAN_COLUMNS), "own"
    )
    blocks = extracted_spans.filter("anchor IS NOT NULL")
    shared_anchors = _find_cross_document_keys(blocks, "anchor", "doc_id")
    candidates = materialize_keys(
        join_lookup(
            blocks,
            shared_anchors.select("anchor"),
            ["anchor"],
            "semi",
            _POSITION_COLUMNS,
        ),
        "suspects",
    )
    release(extracted_spans, shared_anchors)

    distinct_blocks = materialize_keys(
        candidates.groupBy("anchor", "block").agg(F.min("doc_id").alias("first_id")),
        "variants",
    )
    blocks_with_first_id = join_lookup(
        candidates,
        distinct_blocks.drop("anchor"),
        ["block"],
        "inner",
        _POSITION_COLUMNS,
    )
    ambiguous_anchors = _find_cross_document_keys(distinct_blocks, "anchor", "first_id")
    canonical_blocks = join_lookup(
        blocks_with_first_id.filter("doc_id = first_id"),
        ambiguous_anchors.select("anchor"),
        ["anchor"],
        "semi",
        _POSITION_COLUMNS,
    )
    block_contents = with_content(docs, canonical_blocks.select(*_SPAN_COLUMNS)).drop(
        "end"
    )
    windows = materialize(
        map_slices(block_contents, extract_windows, f"{SPAN_SCHEMA}, window bigint"),
        "windows",
    )

    shared_windows = _find_cross_document_keys(windows, "window", "doc_id")
    matches = (
        blocks_with_first_id,
        join_lookup(windows, shared_windows, ["window"], "inner", _POSITION_COLUMNS),
    )
    block_spans, window_spans = (
        df.filter("doc_id > first_id").select(*_SPAN_COLUMNS) for df in matches
    )
    spans = materialize_keys(
        block_spans.union(window_spans).union(intra_doc_spans), "later"
    )
    release(
        intra_doc_spans,
        candidates,
        distinct_blocks,
        ambiguous_anchors,
        windows,
        shared_windows,
    )
    return spans


def _fingerprint_windows(
    texts: TextBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and anchor (minimum n-gram hash) of each word window."""
    ngram_size = -(-window_size // 3)
    ngram_starts = np.arange(max(0, len(texts.word_hashes) - ngram_size + 1))
    min_hashes = rolling_hashes(texts.word_hashes, ngram_starts, ngram_size)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    word_offsets = texts.words.bounds
    window_starts = ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - window_size + 1, 0)
    )
    return (
        offsets_to_segment_ids(word_offsets)[window_starts],
        window_starts,
        min_hashes[window_starts],
    )


def _find_intra_document_repeats(
    texts: TextBatch,
    text_indices: np.ndarray,
    window_starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Merge windows that repeat earlier content in the same text into half-open word ranges (starts, ends)."""
    hashes = rolling_hashes(texts.word_hashes, window_starts, window_size) + mix64(
        text_indices.view(np.uint64)
    )
    _, first_indices, group_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    canonical_starts = window_starts[first_indices[group_ids]]
    duplicates = np.flatnonzero(canonical_starts < window_starts)
    word_ranges = (
        np.maximum(
            window_starts[duplicates], canonical_starts[duplicates] + window_size
        ),
        window_starts[duplicates] + window_size,
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(texts.word_hashes) + 1)
        for positions in word_ranges
    )
    return (
        np.flatnonzero(np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )


def _find_cross_document_keys(
    df: DataFrame, key_col: str, doc_id_col: str
) -> DataFrame:
    """Materialize the keys that occur in multiple documents, with the lowest document id as ``first_id``."""
    id_ranges = df.groupBy(key_col).agg(
        F.min(doc_id_col).alias("first_id"), F.max(doc_id_col).alias("last_id")
    )
    return materialize_keys(
        id_ranges.filter("first_id < last_id").drop("last_id"), "shared"
    )
