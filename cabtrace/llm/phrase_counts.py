"""Compute exact counts of the frequent phrases in a corpus, one phrase length at a time.

Frequent words are ranked by frequency, and the corpus is stored as shards of those ids. Each shard counts
its pairs of adjacent ids with `pair_tiles`, and Spark sums the counts. The frequent pairs are then ranked,
and each pair's id replaces its left id. Adjacent ids now overlap in all but one word, so each iteration
counts phrases one word longer, and only those whose prefix and suffix are both frequent.

Counts are grouped by a binary *key*: either a word and its language separated by a space, or the two ids
of a pair. The ids of the most frequent keys are broadcast, up to a fixed limit. The remaining keys, none
of which can be hot, are joined to the shards that need them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    substring_index,
)

from cabtrace.llm.arrays import pack, pack_rows, unpack
from cabtrace.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    with_computed_columns,
    map_partitions,
    map_slices,
)
from cabtrace.llm.pair_tiles import count_pairs
from cabtrace.llm.text import TextBatch
from cabtrace.operators.joins import join_lookup
from cabtrace.operators.ordered import with_row_number
from cabtrace.sources.scratch import materialize, materialize_keys, release

# Phrases never span a break character. Both breaks and blanks end a word.
_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK * (byte in _BREAKS) + _BLANK * (byte in _BLANKS) for byte in range(256)
)

# Sentinel for positions where no frequent phrase starts. Real ids start at 1.
_GAP_ID = 0
# Little-endian, because Arrow's hash is collision-prone for short keys with leading zeros.
_KEY_ID_DTYPE = np.dtype("<i8")
_MAX_BROADCAST_KEY_BYTES = 64
# Limit the batch size, because an executor holds several copies of each batch it receives from Python.
_ROWS_PER_BATCH = 2**15


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The other settings bound memory without affecting the result: the bytes of text per shard, the log2 of
    a tile's side length, and the maximum number of broadcast keys, each at most 64 bytes.
    """

    min_count: int = 30
    max_words: int = 4
    shard_bytes: int = 2**23
    side_bits: int = 8
    broadcast_keys: int = 2**19

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.max_words < 2:
            raise ValueError("all values must be positive, and max_words at least 2")


@dataclass(frozen=True)
class _ShardReader:
    """Callbacks that count a shard's distinct keys and recode its ids using a key-to-id lookup."""

    tally: Callable[[pa.RecordBatch, int], tuple[pa.Array, np.ndarray]]
    recode: Callable[[pa.RecordBatch, Callable[[pa.Array], np.ndarray]], np.ndarray]


def count_phrases(
    texts: DataFrame, config: PhraseCountConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the word count ``n`` per language, and one DataFrame of frequent phrases per phrase length,
    starting at one word. ``texts`` must have a ``text`` column and a non-null ``lang`` column.

    Each phrase has an ``id``, ``lang``, space-joined ``phrase`` and ``count``. ``heads`` holds the counts of
    its prefixes, shortest first, and ``tails`` those of its suffixes, longest first. Both include the whole
    phrase. For multi-word phrases, ``left`` and ``right`` are the ids of the phrase without its last word
    and without its first word, respectively.
    """
    tokenized = map_slices(
        texts, _tokenize_shard, "keys array<binary>, ids binary", config.shard_bytes
    )
    shards = materialize(
        tokenized.withColumn("shard", monotonically_increasing_id()),
        "shards",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    vocabulary = materialize_keys(
        _aggregate_key_counts(shards, _WORDS, config), "vocabulary"
    )
    word_totals = materialize_keys(
        _decode_word_keys(vocabulary).groupBy("lang").agg(F.sum("count").alias("n")),
        "sizes",
    )
    ranked = _rank_frequent_keys(vocabulary, config)
    reader = _WORDS
    phrases_by_length = [materialize_keys(_decode_word_keys(ranked), "words")]
    release(vocabulary)

    while len(phrases_by_length) < config.max_words:
        recoded = _recode_shards(shards, reader, ranked, config)
        release(shards, ranked)
        shards, reader = recoded, _PAIRS
        ranked = _rank_frequent_keys(
            _aggregate_key_counts(shards, reader, config), config
        )
        phrases_by_length.append(
            materialize_keys(
                _decode_phrase_keys(ranked, phrases_by_length[-1]), "phrases"
            )
        )
    release(shards, ranked)
    return word_totals, phrases_by_length


def _count_keys_per_shard(
    shards: DataFrame, reader: _ShardReader, config: PhraseCountConfig
) -> DataFrame:
    def count_keys(shard: pa.RecordBatch) -> Columns:
        keys, counts = reader.tally(shard, config.side_bits)
        return np.repeat(shard["shard"].to_numpy(), len(counts)), keys, counts

    return _map_shards(shards, count_keys, "shard bigint, key binary, count bigint")


def _aggregate_key_counts(
    shards: DataFrame, reader: _ShardReader, config: PhraseCountConfig
) -> DataFrame:
    return (
        _count_keys_per_shard(shards, reader, config)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _rank_frequent_keys(key_counts: DataFrame, config: PhraseCountConfig) -> DataFrame:
    """Materialize the frequent keys, with their rank by descending count as ``id``."""
    frequent = materialize(
        key_counts.filter(col("count") >= config.min_count), "frequent"
    )
    with_sort_key = frequent.withColumn(
        "order", struct((-col("count")).alias("rarity"), "key")
    )
    ranked = materialize_keys(
        with_row_number(with_sort_key, [], "order", "id").drop("order"), "ranked"
    )
    release(frequent)
    return ranked


def _recode_shards(
    shards: DataFrame,
    reader: _ShardReader,
    ranked: DataFrame,
    config: PhraseCountConfig,
) -> DataFrame:
    """Materialize the shards with each frequent key replaced by its id, and all other keys by ``_GAP_ID``."""
    is_broadcast = (col("id") <= config.broadcast_keys) & (
        length("key") <= _MAX_BROADCAST_KEY_BYTES
    )
    broadcast_lookup = shards.sparkSession.sparkContext.broadcast(
        ranked.filter(is_broadcast).select("key", "id").toArrow()
    )
    remaining_keys = ranked.filter(~is_broadcast).select("key", "id")
    if not remaining_keys.isEmpty():
        keys_by_shard = (
            _count_keys_per_shard(shards, reader, config)
            .join(remaining_keys, "key")
            .groupBy("shard")
        )
        shards = shards.join(
            keys_by_shard.agg(collect_list(struct("key", "id")).alias("own")),
            "shard",
            "left",
        )

    def recode_shard(shard: pa.RecordBatch) -> Columns:
        lookups = [
            [column.combine_chunks() for column in broadcast_lookup.value.columns]
        ]
        lookups += (
            [shard["own"].flatten().flatten()] if "own" in shard.schema.names else []
        )
        keys = pa.concat_arrays([chunk.cast(pa.large_binary()) for chunk, _ in lookups])
        ids = np.concatenate([*(chunk.to_numpy() for _, chunk in lookups), [_GAP_ID]])
        recoded_ids = reader.recode(
            shard,
            lambda queries: ids[pc.index_in(queries, keys).fill_null(-1).to_numpy()],
        )
        return shard["shard"], _serialize_ids(_drop_isolated_ids(recoded_ids))

    recoded = materialize(
        _map_shards(shards, recode_shard, "shard bigint, ids binary"),
        "shards",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    broadcast_lookup.destroy()
    return recoded


def _map_shards(
    shards: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(batch.num_rows):
                columns = compute(batch[row : row + 1])
                for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
                    yield [
                        column[start : start + _ROWS_PER_BATCH] for column in columns
                    ]

    return map_partitions(shards, process_partition, schema)


def _decode_word_keys(key_counts: DataFrame) -> DataFrame:
    word = substring_index(col("key").cast("string"), " ", 1)
    lang = substr("key", octet_length(word) + 2).cast("string")
    counts = array("count")
    return key_counts.withColumns(
        {"lang": lang, "phrase": word, "heads": counts, "tails": counts}
    ).drop("key")


def _decode_phrase_keys(ranked: DataFrame, subphrases: DataFrame) -> DataFrame:
    def unpack_pair_ids(keys: pa.Array) -> Columns:
        return unpack(keys, _KEY_ID_DTYPE)[0].reshape(-1, 2).T

    pairs = with_computed_columns(
        ranked,
        [col("key")],
        unpack_pair_ids,
        "left bigint, right bigint",
        ["id", "count"],
    )
    prefixes = subphrases.selectExpr("id AS left", "lang", "phrase", "heads")
    suffixes = subphrases.selectExpr(
        "id AS right", "substring_index(phrase, ' ', -1) AS last_word", "tails"
    )
    joined = join_lookup(
        join_lookup(pairs, prefixes, ["left"], "inner", ["id"]),
        suffixes,
        ["right"],
        "inner",
        ["id"],
    )
    return joined.withColumns(
        {
            "phrase": concat_ws(" ", "phrase", "last_word"),
            "heads": concat("heads", array("count")),
            "tails": concat(array("count"), "tails"),
        }
    ).drop("last_word")


class _SegmentedTexts(TextBatch):
    """A text batch that also splits words on phrase-delimiting punctuation."""

    @cached_property
    def kinds(self) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(_BYTE_CLASSES), np.uint8)

    @cached_property
    def in_word(self) -> np.ndarray:
        return self.kinds == _IN_WORD


def _tokenize_shard(column: pa.Array, langs: pa.Array) -> Columns:
    """Dictionary-encode texts into one shard: the distinct word keys and each word's 1-based index into them."""
    texts = _SegmentedTexts(column, fold_case=True)
    languages = langs.cast(pa.large_binary()).dictionary_encode()
    words = texts.values(texts.words).dictionary_encode()
    language_ids = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(texts.words.bounds)
    )
    encoded_keys = pa.array(
        language_ids << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    distinct_keys = encoded_keys.dictionary.to_numpy()
    separator = pa.scalar(b" ", pa.large_binary())
    key_parts = words.dictionary.take(
        distinct_keys & 0xFFFFFFFF
    ), languages.dictionary.take(distinct_keys >> 32)
    keys = pa.LargeListArray.from_arrays(
        [0, len(distinct_keys)], pc.binary_join_element_wise(*key_parts, separator)
    )
    break_positions = np.searchsorted(
        texts.words.starts, np.flatnonzero(texts.kinds == _BREAK)
    )
    return keys, _serialize_ids(
        np.insert(encoded_keys.indices.to_numpy() + 1, break_positions, _GAP_ID)
    )


def _serialize_ids(ids: np.ndarray) -> pa.Array:
    """Serialize ids using the narrowest unsigned type that fits, prefixed with its width in bytes."""
    width = np.min_scalar_type(int(ids.max(initial=0))).itemsize
    return pack(np.insert(ids.astype(f"<u{width}"), 0, width), [0, len(ids) + 1])


def _ids_of(shard: pa.RecordBatch) -> np.ndarray:
    raw = unpack(shard["ids"], np.uint8)[0]
    return raw.view(f"<u{raw[0]}")[1:].astype(np.int64)


def _drop_isolated_ids(ids: np.ndarray) -> np.ndarray:
    """Keep only runs of two or more ids, each followed by one gap. Nothing else can form a pair."""
    starts = _pair_starts(ids)
    keep_mask = np.zeros(len(ids) + 1, bool)
    keep_mask[starts] = keep_mask[starts + 1] = keep_mask[starts + 2] = True
    return ids[keep_mask[:-1]]


def _pair_starts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero((ids[:-1] != _GAP_ID) & (ids[1:] != _GAP_ID))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> pa.Array:
    return pack_rows(
        np.stack([left, right], axis=1, dtype=_KEY_ID_DTYPE).view(np.uint8)
    )


def _count_shard_words(
    shard: pa.RecordBatch, _side_bits: int
) -> tuple[pa.Array, np.ndarray]:
    return shard["keys"].flatten(), np.bincount(_ids_of(shard))[1:]


def _recode_words(
    shard: pa.RecordBatch, ids_of: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    return np.append(_GAP_ID, ids_of(shard["keys"].flatten().cast(pa.large_binary())))[
        _ids_of(shard)
    ]


def _count_shard_pairs(
    shard: pa.RecordBatch, side_bits: int
) -> tuple[pa.Array, np.ndarray]:
    ids = _ids_of(shard)
    starts = _pair_starts(ids)
    left, right, counts = count_pairs(ids[starts], ids[starts + 1], side_bits)
    return _pair_keys(left, right), counts


def _recode_pairs(
    shard: pa.RecordBatch, ids_of: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    ids = _ids_of(shard)
    starts = _pair_starts(ids)
    recoded = np.full(len(ids), _GAP_ID)
    recoded[starts] = ids_of(_pair_keys(ids[starts], ids[starts + 1]))
    return recoded


_WORDS = _ShardReader(_count_shard_words, _recode_words)
_PAIRS = _ShardReader(_count_shard_pairs, _recode_pairs)
