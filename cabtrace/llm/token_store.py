"""Store token ids on disk as range-coded blocks, in ascending ``doc_id`` order.

``blocks`` holds one row per block of whole documents. Each block can be decoded and validated
independently; see `range_coder`. Parquet is only the container format: it lets Spark write to any file
system and commit safely when tasks are retried. ``shards`` holds the starting token offset of each file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cabtrace.llm.arrays import lengths_to_offsets, pack
from cabtrace.llm.batches import Columns, map_partitions, resize_batches
from cabtrace.llm.range_coder import CorruptBlockError, decode_block, encode_block
from cabtrace.llm.tokenizing import TextEncoder
from cabtrace.operators.joins import broadcast_if_small

_BLOCK_SCHEMA = (
    "shard int, shard_offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "coded binary"
)
_SHARD_SCHEMA = "shard int, shard_start bigint"
_BLOCK_BYTES = 2**23

# Blocks are already compressed. Small row groups limit how many a reader holds in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(_BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_token_id: int,
    block_bytes: int = _BLOCK_BYTES,
) -> None:
    """Tokenize each text, append ``eos_token_id`` and write the ids to ``path``, which must not exist yet.

    A block holds about ``block_bytes`` of text, or one larger document. Null or empty text is stored as
    just the EOS token. All rows are written, ordered by ``doc_id`` with nulls first and ties broken by
    text hash. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in resize_batches(batches, block_bytes):
            token_ids, offsets = broadcast_encoder.value.encode(
                batch["text"], eos_token_id
            )
            yield [shard], [shard_offset], [len(token_ids)], [batch["doc_id"]], [
                np.diff(offsets)
            ], [encode_block(token_ids)]
            shard_offset += len(token_ids)

    sort_keys = col("doc_id"), xxhash64("text")
    partitioned_docs = docs.select(
        col("doc_id").cast("long"), "text"
    ).repartitionByRange(*sort_keys)
    blocks = map_partitions(
        partitioned_docs.sortWithinPartitions(*sort_keys),
        encode_partition,
        _BLOCK_SCHEMA,
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")

    # The unpartitioned window runs in a single task, but only processes one row per file.
    blocks_by_shard = (
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("shard")
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shards = blocks_by_shard.agg(F.sum("n_tokens").alias("size")).select(
        "shard", shard_start.alias("shard_start")
    )
    shards.write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``
    (little-endian 32-bit integers). Reading a corrupt block raises an error.
    """
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks").join(shards, "shard")
    )
    blocks_with_start = blocks.selectExpr(
        "shard_start + shard_offset AS start", "doc_ids", "lengths", "coded"
    )
    return map_partitions(
        blocks_with_start,
        _read_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for start, doc_ids, lengths, encoded in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        token_ids = decode_block(encoded.as_py())
        offsets = lengths_to_offsets(lengths.values.to_numpy())
        if offsets[-1] != len(token_ids):
            raise CorruptBlockError(
                "the documents' lengths do not add up to the block's"
            )
        yield doc_ids.values, start.as_py() + offsets[:-1], lengths.values, pack(
            token_ids, offsets
        )
