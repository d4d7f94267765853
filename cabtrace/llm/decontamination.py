"""Detect and remove benchmark contamination in a training corpus.

The corpus is read in shards of a few megabytes, and a word-level FM-index is built for each. Backward
search finds the occurrences of every distinct benchmark *window* (word n-gram), and the matched words
are merged into spans. The corpus is never shuffled, and matching is exact rather than hash-based.

The benchmark is broadcast in size-bounded blocks. Each additional block requires another pass over the
corpus, and matches accumulate across passes.

In this module, a word is a run of ASCII letters (lowercased), digits and non-ASCII characters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    octet_length,
    shiftleft,
    struct,
    transform,
)

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    ranges,
    reduce_segments,
    run_offsets,
    unpack,
)
from cabtrace.llm.batches import Columns, with_computed_columns, quoted
from cabtrace.llm.fm_index import SENTINEL, FmIndex
from cabtrace.llm.spans import apply_span_removals, positional_column_names
from cabtrace.llm.text import TextBatch
from cabtrace.operators.ordered import with_running_total
from cabtrace.sources.scratch import materialize, release, staged

_MATCH_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "hit_spans": "array<struct<start: int, end: int>>",
}
# Bytes counted per item on top of its id and text, to limit the number of short items in a block.
_ITEM_OVERHEAD = 32


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.

    The other settings affect only memory use and run time: ``shard_bytes`` is the text size per index,
    ``block_bytes`` the size per broadcast block, and ``sample_step`` the suffix array sampling interval.
    """

    window_words: int = 10
    shard_bytes: int = 2**21
    block_bytes: int = 2**23
    sample_step: int = 16

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("all sizes must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``carry`` columns and the benchmark matches found in its ``text``.

    ``n_words`` is the word count, ``n_hit`` the number of words covered by a matching window, and
    ``hit_spans`` the byte ranges of consecutive matched words. ``item_ids`` lists the distinct ids of
    the matching benchmark items, sorted as strings.

    Null or empty text has no words or matches, and a text longer than a shard is indexed whole. Rows are
    independent, so null ids, duplicate ids and duplicate rows are preserved. Output columns replace
    ``carry`` columns of the same name. ``benchmark`` must have ``item_id`` and ``text`` columns. Items
    without words never match, items with a null id match but are not listed, and a shared window lists
    every item containing it. An empty benchmark produces no matches, and empty ``docs`` returns no rows.
    """
    carry_cols = [name for name in carry if name.lower() not in _MATCH_FIELDS]
    aliases = positional_column_names(carry_cols)
    empty_matches = (
        array().cast(_MATCH_FIELDS[name]) for name in ("item_ids", "hit_spans")
    )
    df = docs.select(*map(quoted, carry_cols), "text", *empty_matches).toDF(
        *aliases, "text", "item_ids", "hit_spans"
    )

    blocks = _broadcast_benchmark_blocks(benchmark, config)
    materialized = []
    block = next(blocks)
    for next_block in blocks:
        df = materialize(
            _with_matches(df, block, config, [*aliases, "text"]), "searched"
        )
        release(*materialized)
        block.destroy()
        block, materialized = next_block, [df]
    return _with_matches(df, block, config, aliases).toDF(*carry_cols, *_MATCH_FIELDS)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove the spans found by `find_contamination` from ``text``, preserving all rows and columns.

    Adds or replaces ``removed_spans`` and ``n_removed_words``. Null and unmatched texts are unchanged,
    and a fully contaminated text is left with no words.
    """
    aliases = positional_column_names(docs.columns)
    matches = find_contamination(
        docs.select("*", "text").toDF(*aliases, "text"), benchmark, config, aliases
    )
    packed_spans = transform(
        "hit_spans",
        lambda span: shiftleft(span["start"].cast("long"), 32) + span["end"],
    )
    return apply_span_removals(matches.withColumn("cuts", packed_spans), docs.columns)


class _Words(TextBatch):
    """A text batch tokenized on non-alphanumeric ASCII characters."""

    def __init__(self, column: pa.Array) -> None:
        super().__init__(column, fold_case=True)
        encoded = self.values(self.words).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @cached_property
    def in_word(self) -> np.ndarray:
        data = self.data
        return (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )


class _BenchmarkWindows:
    """Distinct benchmark windows, stored as ranges of ``codes``, and the items containing each.

    Windows found in the same set of items share a *group*, so the item list for a common template is
    stored only once.
    """

    def __init__(self, items: pa.Table, window_size: int) -> None:
        words = _Words(items["text"].combine_chunks())
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        word_counts = np.diff(words.words.bounds)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        starts = ranges(words.words.bounds[:-1], window_counts)
        item_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        lengths = np.minimum(word_counts, window_size)[item_indices]
        packed_windows = pack(
            self.codes[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        window_ids = (
            packed_windows.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        first_indices = np.unique(window_ids, return_index=True)[1]
        self.starts = starts[first_indices]
        self.ends = (starts + lengths)[first_indices]

        window_items = np.unique(window_ids << 32 | item_indices)
        groups = pack(
            window_items.astype(np.int32), run_offsets(window_items >> 32)
        ).dictionary_encode()
        self.groups = groups.indices.to_numpy()
        self._ids = items["item_id"].combine_chunks()
        self._members, self._bounds = unpack(groups.dictionary, np.int32)

    def item_ids(self, groups: np.ndarray) -> list[str]:
        members = self._members[
            ranges(
                self._bounds[groups], self._bounds[groups + 1] - self._bounds[groups]
            )
        ]
        return self._ids.take(np.unique(members)).drop_null().to_pylist()


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[Broadcast]:
    """Yield at least one broadcast block of windows. Only a block's last item may overrun the size limit."""

    def broadcast_windows(block: DataFrame) -> Broadcast:
        windows = _BenchmarkWindows(
            block.select("item.*").toArrow(), config.window_words
        )
        return benchmark.sparkSession.sparkContext.broadcast(windows)

    item = struct(
        col("item_id").cast("string").alias("item_id"), col("text").alias("text")
    )
    items = benchmark.filter("text IS NOT NULL").select(item.alias("item")).distinct()
    item_bytes = (
        octet_length(concat_ws("", "item.item_id", "item.text")) + _ITEM_OVERHEAD
    )
    total_bytes = items.select(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= config.block_bytes:
        yield broadcast_windows(items)
        return
    with staged(
        with_running_total(items, [], "item", item_bytes, "end"), "benchmark"
    ) as staged_items:
        for start in range(0, total_bytes, config.block_bytes):
            block = staged_items.filter(
                (col("end") - item_bytes).between(start, start + config.block_bytes - 1)
            )
            if not block.isEmpty():
                yield broadcast_windows(block)


def _with_matches(
    df: DataFrame, block: Broadcast, config: ContaminationConfig, carry: Sequence[str]
) -> DataFrame:
    inputs = [col(name) for name in ("text", "item_ids", "hit_spans")]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    search_shard = partial(_search_shard, block, config.sample_step)
    return with_computed_columns(
        df, inputs, search_shard, schema, carry, config.shard_bytes
    )


def _search_shard(
    block: Broadcast,
    sample_step: int,
    column: pa.Array,
    known_items: pa.Array,
    known_spans: pa.Array,
) -> Columns:
    windows, shard = block.value, _Words(column)
    offsets = shard.words.bounds
    index = FmIndex(np.insert(shard.codes + 1, offsets[1:], SENTINEL), sample_step)
    # Benchmark words missing from the shard map to SENTINEL, so they never match.
    symbols = np.full(len(windows.vocabulary) + 1, SENTINEL)
    vocab_indices = pc.index_in(shard.vocabulary, windows.vocabulary).fill_null(
        len(windows.vocabulary)
    )
    symbols[vocab_indices.to_numpy()] = np.arange(1, len(vocab_indices) + 1)

    start_rows, end_rows = index.search(
        symbols[windows.codes], windows.starts, windows.ends
    )
    window_ids = offsets_to_segment_ids(lengths_to_offsets(end_rows - start_rows))
    positions = index.locate(ranges(start_rows, end_rows - start_rows))
    doc_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
    )
    starts = positions - doc_indices
    is_hit = _covered_word_mask(
        shard,
        starts,
        starts + windows.ends[window_ids] - windows.starts[window_ids],
        known_spans,
    )

    item_ids = known_items.to_pylist()
    doc_groups = np.unique(doc_indices << 32 | windows.groups[window_ids])
    for start, end in pairwise(run_offsets(doc_groups >> 32)):
        doc_index = doc_groups[start] >> 32
        item_ids[doc_index] = sorted(
            {
                *item_ids[doc_index],
                *windows.item_ids(doc_groups[start:end] & 0xFFFFFFFF),
            }
        )
    return (
        np.diff(offsets),
        reduce_segments(np.add, is_hit, offsets),
        item_ids,
        _build_hit_spans(shard, is_hit),
    )


def _covered_word_mask(
    shard: TextBatch, starts: np.ndarray, ends: np.ndarray, spans: pa.Array
) -> np.ndarray:
    """Return a mask of the words covered by the given word ranges or by their document's byte ``spans``."""
    doc_offsets = shard.bounds[pc.list_parent_indices(spans).to_numpy()]
    byte_bounds = spans.flatten().flatten()
    word_bounds = (
        shard.words.starts.searchsorted(doc_offsets + bound.to_numpy())
        for bound in byte_bounds
    )
    start_counts, end_counts = (
        np.bincount(np.append(*positions), minlength=len(shard.words.starts) + 1)
        for positions in zip((starts, ends), word_bounds)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _build_hit_spans(shard: TextBatch, is_hit: np.ndarray) -> pa.Array:
    """Return the byte ranges of consecutive matched words in each document."""
    words, hits = shard.words, np.flatnonzero(is_hit)
    hit_docs = np.searchsorted(words.bounds, hits, "right") - 1
    runs = run_offsets(hits - np.arange(len(hits)) + hit_docs)
    run_docs = hit_docs[runs[:-1]]
    byte_bounds = words.starts[hits[runs[:-1]]], words.ends[hits[runs[1:] - 1]]
    fields = [
        (bound - shard.bounds[run_docs]).astype(np.int32) for bound in byte_bounds
    ]
    offsets = lengths_to_offsets(np.bincount(run_docs, minlength=len(shard)))
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
    )
