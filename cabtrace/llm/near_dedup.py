"""Near-duplicate document detection: band SetSketch registers, filter candidates by likelihood, then verify."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cabtrace.llm import set_sketch
from cabtrace.llm.batches import Columns, map_slices
from cabtrace.llm.similarity import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    build_sketch_columns,
    with_canonical_span,
)
from cabtrace.llm.spans import DOC_KEY_COLUMNS, select_keyed_texts
from cabtrace.llm.text import TextBatch, shingle_sets
from cabtrace.operators.joins import broadcast_if_small
from cabtrace.sources.scratch import materialize, materialize_keys, release


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether the row has that id).

    A text shorter than the shingle size forms one shingle. A null text, or one without words, has no
    shingles and matches nothing. A row with a null id also matches nothing and is kept with a null
    ``component_id``. Rows that share an id are each evaluated on their own text. Other columns are ignored.
    Very long texts are compared in full, so memory use grows with text length. Empty input returns no rows.
    """
    return _find_components(docs, similarity).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `near_duplicates` keeps, with all their columns.

    Kept rows with the same id and text are deduplicated to one row. Rows with a null id or
    without words are always retained.
    """
    eligible = _find_components(docs, similarity).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    counts = eligible.groupBy(*DOC_KEY_COLUMNS, "kept").count()
    duplicate_keys = materialize_keys(
        counts.filter("NOT kept OR count > 1").drop("count"), "surplus"
    )
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed = docs.select(col("doc_id").cast("long"), xxhash64("text"), "*").toDF(
        *DOC_KEY_COLUMNS, *aliases
    )
    result = keyed.join(broadcast_if_small(duplicate_keys), DOC_KEY_COLUMNS, "anti")
    retained_keys = duplicate_keys.filter("kept")
    if not retained_keys.isEmpty():
        result = result.union(
            keyed.join(
                broadcast_if_small(retained_keys), DOC_KEY_COLUMNS, "semi"
            ).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return result.select(*aliases).toDF(*docs.columns)


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_registers = similarity.values

    def sketch_batch(
        doc_ids: pa.Array, text_keys: pa.Array, text_column: pa.Array
    ) -> Columns:
        texts = TextBatch(text_column, fold_case=True)
        word_offsets = texts.words.bounds[:-1]
        word_counts = np.diff(texts.words.bounds)
        shingles, offsets = shingle_sets(
            texts.word_hashes, word_offsets, word_counts, similarity.shingle_words
        )
        sketches = set_sketch.build_sketches(shingles, offsets, num_registers)
        sketch_columns = build_sketch_columns(
            texts, texts.bounds[:-1], texts.bounds[1:], np.diff(offsets), sketches
        )
        return (
            doc_ids,
            text_keys,
            np.zeros(len(doc_ids), np.int32),
            pc.binary_length(text_column).fill_null(0),
            *sketch_columns,
        )

    sketched = materialize(
        map_slices(select_keyed_texts(docs), sketch_batch, SKETCH_SCHEMA), "sketches"
    )
    component_id = col("first.doc_id").alias("component_id")
    is_canonical = col("first.doc_id").eqNullSafe(col("doc_id")).alias("kept")
    clustered = with_canonical_span(docs, sketched, similarity, set_sketch.may_reach)
    result = materialize(
        clustered.select(*DOC_KEY_COLUMNS, "n_shingles", component_id, is_canonical),
        "near-duplicates",
    )
    release(sketched)
    return result
