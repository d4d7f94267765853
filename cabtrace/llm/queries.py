"""Predefined queries for the corpus operators. Each takes a Spark session and a data directory.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from cabtrace.llm import (
    bpe,
    collocations,
    decontamination,
    embedding_dedup,
    line_dedup,
    near_dedup,
    repetition,
    substring_dedup,
    token_store,
    toxicity,
    url_filter,
    whitening,
)
from cabtrace.llm.batches import limit_arrow_batch_bytes
from cabtrace.llm.tokenizing import WordEncoder
from cabtrace.sources.scratch import materialize, release, create_scratch_dir
from cabtrace.sources.tables import create_df_from_columns

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Scale and offset for converting embeddings to fixed point, and the number of whitened components to keep.
FIXED_POINT_SCALE = 1_024
FIXED_POINT_OFFSET = 100_000
WHITENED_COMPONENTS = 8

# Crawl filtering rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
# Hostname keywords that mark a host as a blocked seed: advertising, adult, gambling, drug and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# DuckDB reference query for each page's rule-based verdict. The tests compare `url_verdicts` against it.
RULE_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, u.host, u.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
GROUP BY ALL
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, limiting the session's Arrow batch size for document-sized rows."""
    limit_arrow_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_word_encoder() -> WordEncoder:
    return WordEncoder(tokenizer_path(WORD_TOKENIZER_FILE))


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    train_labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(table(spark, data_dir, "documents"), train_labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_path(BYTE_RANKS_FILE))
    return bpe.encode(
        table(spark, data_dir, "documents"), ranks, with_decoded=True
    ).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that appear earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, based on URL rules or its host's position in the link graph."""
    rules = create_df_from_columns(
        spark, "host string, path string, verdict string", *zip(*URL_RULES)
    )
    return url_filter.filter_urls(
        table(spark, data_dir, "pages"), rules, BLOCKED_HOST_WORDS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether it is the canonical vector."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    metrics = repetition.evaluate_repetition(table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    repeat_columns = ["n_maximal_repeats", "covered_words", "longest_repeat"]
    return metrics.select(
        "doc_id", *count_columns, "base_failed", "kept", *repeat_columns
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the long passages that appear earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).withColumn(
        "has_repeat", size("removed_spans") > 0
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back the location, count and checksum of each document's token ids."""
    path = create_scratch_dir(spark, "tokens")
    token_store.write_tokens(
        table(spark, data_dir, "documents"), path, load_word_encoder(), END_ID
    )
    return (
        token_store.read_tokens(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words covered by benchmark n-grams, and a summary of the matched items."""
    tables = (table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words."""
    return collocations.mine_collocations(table(spark, data_dir, "documents")).drop("k")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten fixed-point embeddings and return one row per vector and leading component, with fit diagnostics.

    ``deviation`` is the exact squared distance from the mean times n squared, or null on 64-bit overflow.
    Vectors with an element that cannot be represented in 64-bit fixed point are dropped.
    """
    scaled_expr = f"{FIXED_POINT_SCALE} * CAST(c AS double)"
    fixed_point_expr = f"IF(abs({scaled_expr}) < pow(2, 63), try_add(floor({scaled_expr}), {FIXED_POINT_OFFSET}), NULL)"
    embeddings = table(spark, data_dir, "embeddings")
    quantized = materialize(
        embeddings.selectExpr(
            "vec_id", f"transform(embedding, c -> {fixed_point_expr}) AS x"
        ),
        "fixed",
    )
    model = whitening.fit_whitening(quantized, WHITENED_COMPONENTS, "x")

    n = lit(model.n).cast("long")
    sums = lit(model.sums.tolist()).try_cast("array<bigint>")
    diffs = zip_with(
        "x", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    squares = transform(diffs, lambda diff: try_multiply(diff, diff))
    deviation = aggregate(squares, lit(0).cast("long"), lambda acc, x: try_add(acc, x))
    whitened = whitening.whiten(
        quantized.withColumn("deviation", deviation),
        model,
        "x",
        ["vec_id", "deviation"],
    )
    release(quantized)
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )
