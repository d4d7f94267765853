"""Extract and remove spans (byte ranges) of document text.

A span joins to its document on ``doc_id`` and ``text_key``, a hash of the text, so it matches the right
row even with duplicate ids. Texts are not shuffled as long as the spans are small enough to broadcast.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    shiftleft,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)
from cabtrace.llm.batches import Columns, with_computed_columns, map_slices
from cabtrace.llm.text import TextBatch
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.sources.scratch import materialize_keys

DOC_KEY_COLUMNS = ["doc_id", "text_key"]
SPAN_SCHEMA = "doc_id bigint, text_key bigint, start int, end int"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns and ``text`` for every row."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), "text"
    )


def select_keyed_texts_with_id(docs: DataFrame) -> DataFrame:
    """Return `select_keyed_texts` filtered to rows with a non-null ``doc_id``."""
    return select_keyed_texts(docs).filter(col("doc_id").isNotNull())


def locate(
    ids: pa.Array,
    keys: pa.Array,
    texts: TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Convert batch-relative byte ranges to document-relative `SPAN_SCHEMA` columns."""
    doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    return (
        ids.take(doc_indices),
        keys.take(doc_indices),
        starts - texts.bounds[doc_indices],
        ends - texts.bounds[doc_indices],
    )


def with_content(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the distinct spans with their bytes in a ``content`` column."""
    span_cols = [name for name in spans.columns if name not in DOC_KEY_COLUMNS]
    spans_by_doc = materialize_keys(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set(struct(*span_cols)).alias("spans")
        ),
        "lists",
    )
    joined = select_keyed_texts(docs).join(
        broadcast_if_small(spans_by_doc), DOC_KEY_COLUMNS
    )
    exploded = joined.select(
        *DOC_KEY_COLUMNS, col("text").cast("binary"), "spans"
    ).select(*DOC_KEY_COLUMNS, "text", inline("spans"))
    content = substring("text", col("start") + 1, col("end") - col("start"))
    return exploded.select(*DOC_KEY_COLUMNS, *span_cols, content.alias("content"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the union of the spans from ``text``, preserving every row and column of ``docs``.

    Adds ``removed_spans`` (byte offsets into the original text) and ``n_removed_words``. Each removal leaves
    one separator, a line feed if one was adjacent. No separator is left at the start or end of the text.
    """
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(sort_array(collect_set(packed)))
    merged_spans = materialize_keys(
        map_slices(
            spans_by_doc,
            _merge_spans,
            "doc_id bigint, text_key bigint, cuts array<bigint>",
        ),
        "cuts",
    )

    join_keys = (col("doc_id").cast("long"), xxhash64("text"))
    aliases = positional_column_names(docs.columns)
    joined = (
        docs.select(*join_keys, "*")
        .toDF(*DOC_KEY_COLUMNS, *aliases)
        .join(broadcast_if_small(merged_spans), DOC_KEY_COLUMNS, "left")
    )
    return apply_span_removals(joined, docs.columns)


def apply_span_removals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the `remove_spans` output from rows whose ``columns`` are aliased by `positional_column_names`.

    The ``cuts`` column holds each row's sorted, disjoint spans, packed as ``start * 2 ** 32 + end``.
    """
    aliases = positional_column_names(columns)
    lower_names = [name.lower() for name in columns]
    computed_cols = ["text", "removed_spans", "n_removed_words"]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, columns)
        if name.lower() not in computed_cols
    }
    schema = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_words bigint"
    cleaned = with_computed_columns(
        df,
        [col(aliases[lower_names.index("text")]), col("cuts")],
        _remove_spans_batch,
        schema,
        [*passthrough],
    )
    output_cols = [
        alias if alias in passthrough else name
        for alias, name in zip(aliases, lower_names)
    ]
    output_cols += [name for name in computed_cols if name not in output_cols]
    return cleaned.select(*output_cols).toDF(
        *(passthrough.get(name, name) for name in output_cols)
    )


def positional_column_names(columns: Sequence[str]) -> list[str]:
    """Return positional aliases that prevent collisions between the caller's columns and added ones."""
    return [f"column_{index}" for index in range(len(columns))]


def _merge_spans(ids: pa.Array, keys: pa.Array, lists: pa.Array) -> Columns:
    """Merge each document's sorted spans that overlap or are at most one separator apart."""
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    packed = lists.flatten().to_numpy()
    doc_prefixes = offsets_to_segment_ids(offsets) << 32
    starts = doc_prefixes + (packed >> 32)
    max_ends = np.maximum.accumulate(doc_prefixes + (packed & 0xFFFFFFFF))
    is_new_span = np.append(True, starts[1:] > max_ends[:-1] + 1)
    merged = starts[is_new_span] << 32 | max_ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF
    return (
        ids,
        keys,
        pa.LargeListArray.from_arrays(lengths_to_offsets(is_new_span)[offsets], merged),
    )


def _remove_spans_batch(column: pa.Array, cuts: pa.Array) -> Columns:
    offsets = lengths_to_offsets(cuts.value_lengths().fill_null(0).to_numpy())
    packed = cuts.flatten().to_numpy()
    starts = (packed >> 32).astype(np.int32)
    ends = packed.astype(np.int32)
    has_spans = np.diff(offsets) > 0
    affected_texts = column.filter(has_spans).cast(pa.large_binary())
    cleaned_texts = [
        _remove_byte_ranges(raw, starts[lo:hi].tolist(), ends[lo:hi].tolist())
        for raw, (lo, hi) in zip(
            affected_texts.to_pylist(), pairwise(np.unique(offsets))
        )
    ]
    take_indices = np.where(
        has_spans, len(column) + np.cumsum(has_spans) - 1, np.arange(len(column))
    )
    all_texts = pa.concat_arrays(
        [column.cast(pa.large_binary()), pa.array(cleaned_texts, pa.large_binary())]
    )

    texts = TextBatch(affected_texts)
    doc_starts = np.repeat(texts.bounds[:-1], np.diff(offsets)[has_spans])
    start_words, end_words = (
        texts.words.starts.searchsorted(doc_starts + positions)
        for positions in (starts, ends)
    )
    removed_spans = pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    n_removed_words = reduce_segments(np.add, end_words - start_words, offsets)
    return (
        all_texts.take(take_indices).view(pa.large_string()),
        removed_spans,
        n_removed_words,
    )


def _remove_byte_ranges(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> bytes:
    output = bytearray(text[: starts[0]])
    for end, next_start in zip(ends, [*starts[1:], len(text)]):
        prev_byte = output[-1:]
        next_byte = text[end : end + 1]
        if prev_byte and (not next_byte or next_byte == b"\n"):
            del output[-1]
            output += text[end:next_start]
        else:
            output += text[end + 1 : next_start]
    return bytes(output)
