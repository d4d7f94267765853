"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
preserve the input schema, updating ``n_chars`` where text was removed. Every stage processes texts of any
length without truncation, leaves other columns unchanged regardless of their names, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cabtrace.llm import (
    line_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from cabtrace.llm.batches import limit_arrow_batch_bytes
from cabtrace.llm.text import WORD_PATTERN
from cabtrace.sources.scratch import materialize, release


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string, and a score equal to the threshold counts as toxic. Ids are
    ignored, so duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of consecutive lines and drop documents left with no words as a result.

    The occurrence with the lowest id is kept; duplicate rows tie and are all kept. Rows with null or empty
    text or a null id pass through unchanged.
    """
    limit_arrow_batch_bytes(spark)
    return _apply_text_removal(line_dedup.remove_repeated_lines, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    The similarity threshold is inclusive, and duplicate rows are reduced to one. Rows with null text, no
    words or a null id are always kept.
    """
    limit_arrow_batch_bytes(spark)
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages and drop documents left with no words as a result.

    The occurrence with the lowest id is kept; duplicate rows tie and are all kept. Rows with null or empty
    text or a null id pass through unchanged.
    """
    limit_arrow_batch_bytes(spark)
    return _apply_text_removal(substring_dedup.remove_repeated_passages, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence using best-fit packing.

    Long texts are split into chunks, and null or empty text yields only the end token. Duplicate rows are
    all packed, into different sequences. A null or missing source never causes a conflict, and ties
    between equally good fits are broken deterministically.
    """
    limit_arrow_batch_bytes(spark)
    return packing.pack_best_fit(
        packing.measure_documents(docs, queries.load_word_encoder(), queries.END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    (stage_name, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, queries.table(spark, sf_dir, "documents"), sf_dir),
        stage_name,
    )
    for stage_name, stage in remaining_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
        release(previous_docs)
    return docs


def _apply_text_removal(remove_text, docs: DataFrame) -> DataFrame:
    """Apply a text-removal operator. Rows it does not modify pass through, even if their text is empty."""
    # Temporarily rename the caller's columns to avoid collisions with those the operator adds.
    temp_columns = [
        name if name in ("doc_id", "text", "n_chars") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    has_removed_spans = size("removed_spans") > 0
    cleaned_docs = remove_text(docs.toDF(*temp_columns)).filter(
        ~has_removed_spans | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in temp_columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_docs = cleaned_docs.withColumn(
            "n_chars", when(has_removed_spans, text_length).otherwise(col("n_chars"))
        )
    return cleaned_docs.select(*temp_columns).toDF(*docs.columns)
