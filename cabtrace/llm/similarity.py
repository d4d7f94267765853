"""Connected components of near-duplicate texts, found by LSH banding of their shingle-set sketches.

1. Identical texts are deduplicated by a cryptographic digest, so exact copies are processed only once.
2. Sets whose sketches match on a whole band share a bucket. Within each bucket, sketch comparisons
   link potentially similar sets into *candidate components*.
3. The text of each candidate is fetched once, and links are verified by exact Jaccard similarity.

Bucket and component sizes are not capped: `linking` distributes large ones across tasks. Templated pages
just below the threshold chain into one large candidate component, which is then verified bucket by bucket.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cabtrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_rows,
    ranges,
    reduce_segments,
    run_offsets,
    unpack,
)
from cabtrace.llm.batches import Columns
from cabtrace.llm.linking import Comparison, find_connected_components, with_root_rows
from cabtrace.llm.spans import DOC_KEY_COLUMNS, SPAN_SCHEMA, with_content
from cabtrace.llm.text import TextBatch, exact_shingle_sets
from cabtrace.operators.joins import join_lookup
from cabtrace.sources.scratch import materialize, materialize_keys, release

SKETCH_SCHEMA = f"{SPAN_SCHEMA}, n_shingles bigint, digest binary, sketch binary"

# Takes pairs of sketches, their set sizes and a threshold, and returns a mask of the pairs that may meet it.
SketchTest = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, float], np.ndarray
]

_SKETCH_DTYPE = np.dtype("<u2")
# Bytes added to each text's length when sizing tiles, to limit the number of short texts per tile.
_TEXT_OVERHEAD = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Two texts are linked if the Jaccard similarity of their sets of
    lowercased shingles of ``shingle_words`` words is at least ``percent`` percent.

    Bands are tuned so that a pair at the threshold shares no band with probability at most ``miss``, using
    sketches of at most ``max_values`` values. Tile sizes limit task memory and do not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    miss: float = 1e-5
    max_values: int = 128
    tile_sketches: int = 4096
    tile_bytes: int = 2**22

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.miss < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, miss between 0 and 1 and shingle_words positive"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the longest bands that meet the target recall."""
        for rows_per_band in range(self.max_values, 0, -1):
            band_match_prob = (self.percent / 100) ** rows_per_band
            for n_bands in range(1, self.max_values // rows_per_band + 1):
                if (1 - band_match_prob) ** n_bands <= self.miss:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_values} values are too few for this threshold and recall"
        )

    @property
    def values(self) -> int:
        return math.prod(self.banding)

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch values. A pair at the threshold has fewer with probability below ``miss``."""
        n, p = self.values, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(tail < self.miss for tail in accumulate(binomial_pmf))


def build_sketch_columns(
    texts: TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
) -> Columns:
    """Build the last three `SKETCH_SCHEMA` columns for byte ranges from their set sizes and 16-bit sketches."""
    contents = (
        texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = [
        hashlib.blake2b(content, digest_size=16).digest() for content in contents
    ]
    return sizes, digests, pack_rows(sketches.astype(_SKETCH_DTYPE))


def with_canonical_span(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    test: SketchTest | None = None,
) -> DataFrame:
    """Return each `SKETCH_SCHEMA` span of ``docs`` with ``first``, the minimum (id, start) in its component.

    Spans with a null id or an empty shingle set form singleton components.
    """
    span_key = struct("doc_id", "start")
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    earliest = F.min(
        struct("doc_id", "start", "end", "text_key", "n_shingles", "sketch")
    )
    nodes = linkable.groupBy("digest").agg(
        earliest.alias("set"), count("*").alias("copies")
    )
    nodes = materialize(
        nodes.select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "set.*"
        ),
        "sets",
    )

    buckets = _build_candidate_buckets(nodes, similarity)
    compare = partial(
        _compare_sketches, similarity.percent, similarity.least_agreement, test
    )
    candidate_components = find_connected_components(
        buckets, nodes.select("node", "n_shingles", "sketch"), compare
    )
    roots = _verify_candidates(docs, nodes, candidate_components, buckets, similarity)
    duplicates = nodes.join(with_root_rows(roots), "node", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize_keys(
        duplicates.select(
            "digest", coalesce("root", "node").alias("root"), "doc_id", "start"
        ),
        "grouped",
    )
    canonical_by_root = materialize_keys(
        duplicates.groupBy("root").agg(F.min(span_key).alias("first")), "leaders"
    )
    canonical_by_digest = materialize_keys(
        join_lookup(
            duplicates, canonical_by_root, ["root"], "inner", ["digest"]
        ).select("digest", "first"),
        "firsts",
    )
    release(nodes, buckets, candidate_components, roots, duplicates, canonical_by_root)

    joined = join_lookup(
        sketches.drop("sketch"),
        canonical_by_digest,
        ["digest"],
        "left",
        ["doc_id", "start"],
    )
    canonical_span = coalesce(when(col("doc_id").isNotNull(), col("first")), span_key)
    return joined.withColumn("first", canonical_span).drop("digest")


def _build_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of every LSH bucket that has more than one member."""
    n_bands, rows_per_band = similarity.banding
    band_bytes = rows_per_band * _SKETCH_DTYPE.itemsize
    band_keys = nodes.select(
        "node", "sketch", explode(sequence(lit(0), lit(n_bands - 1))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    band_keys = band_keys.select("node", bucket.alias("group"))
    bucket_sizes = materialize_keys(
        band_keys.groupBy("group").agg(count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    members = join_lookup(band_keys, bucket_sizes, ["group"], "inner", ["node"])
    members = materialize_keys(
        members.withColumn("tiles", ceil(col("size") / similarity.tile_sketches)),
        "members",
    )
    release(bucket_sizes)
    return members


def _verify_candidates(
    docs: DataFrame,
    nodes: DataFrame,
    candidate_components: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    spans = nodes.join(with_root_rows(candidate_components), "node").select(
        *DOC_KEY_COLUMNS, "start", "end", "node", col("root").alias("group")
    )
    texts = materialize(
        with_content(docs, spans)
        .select("node", "group", "content")
        .dropDuplicates(["node"]),
        "texts",
    )
    n_tiles = ceil(F.sum(length("content") + _TEXT_OVERHEAD) / similarity.tile_bytes)
    group_sizes = materialize_keys(
        texts.groupBy("group").agg(count("*").alias("size"), n_tiles.alias("tiles")),
        "sizes",
    )
    members = join_lookup(
        texts.drop("content"), group_sizes, ["group"], "inner", ["node"]
    )
    roots = find_connected_components(
        members, texts.drop("group"), partial(_compare_sets, similarity), buckets
    )
    release(texts, group_sizes)
    return roots


def _compare_sketches(
    percent: int, least_agreement: int, test: SketchTest | None, rows: pa.RecordBatch
) -> Comparison:
    sketches = unpack(rows["sketch"], _SKETCH_DTYPE)[0].reshape(rows.num_rows, -1)
    sizes = rows["n_shingles"].to_numpy()

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        passed = _passes_size_filter(sizes[left], sizes[right], percent)
        passed[passed] = (sketches[left[passed]] == sketches[right[passed]]).sum(
            axis=1
        ) >= least_agreement
        if test and passed.any():
            left, right = left[passed], right[passed]
            passed[passed] = test(
                sketches[left],
                sketches[right],
                sizes[left],
                sizes[right],
                percent / 100,
            )
        return passed

    return is_similar


def _compare_sets(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Comparison:
    shingles, offsets = exact_shingle_sets(rows["content"], similarity.shingle_words)
    sizes = np.diff(offsets)
    # Give each cell its own shingle ids so a single mask can hold one probe row from every cell at once.
    cell_ids = np.repeat(
        offsets_to_segment_ids(run_offsets(rows["cell"].to_numpy())), sizes
    )
    shingle_ids = np.unique(cell_ids << 32 | shingles, return_inverse=True)[1]
    in_probe = np.zeros(len(shingle_ids), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        passed = _passes_size_filter(sizes[left], sizes[right], similarity.percent)
        left, right = left[passed], right[passed]
        probes = np.unique(left)
        probe_shingles = shingle_ids[ranges(offsets[probes], sizes[probes])]
        in_probe[probe_shingles] = True
        hits = in_probe[shingle_ids[ranges(offsets[right], sizes[right])]]
        in_probe[probe_shingles] = False
        intersection_sizes = reduce_segments(
            np.add, hits, lengths_to_offsets(sizes[right])
        )
        passed[passed] = 100 * intersection_sizes >= similarity.percent * (
            sizes[left] + sizes[right] - intersection_sizes
        )
        return passed

    return is_similar


def _passes_size_filter(
    left_sizes: np.ndarray, right_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * np.minimum(left_sizes, right_sizes) >= percent * np.maximum(
        left_sizes, right_sizes
    )
