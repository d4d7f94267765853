"""Test the corpus queries that have a SQL equivalent against that SQL in DuckDB."""

import random

import duckdb
import pytest
from corpus import EDGE_CASE_TEXTS, generate_text
from support import assert_same_rows, write_table

from cabtrace.llm import queries, statements

CASES = {
    "contamination": (
        queries.benchmark_contamination,
        statements.BENCHMARK_CONTAMINATION_SQL,
    ),
    "collocations": (queries.top_collocations, statements.TOP_COLLOCATIONS_SQL),
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls, duplicates and a small vocabulary to force frequent, tied phrases."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(5)
    texts = [
        generate_text(i, rng.randrange(90), 4).replace("w3 w3 ", "W3; ")
        for i in range(150)
    ] + EDGE_CASE_TEXTS
    texts += ["New York\tCity, ÉTÉ 東京 🙂"] * 70
    langs = ["en", None, "und"]
    docs = [
        {"doc_id": i, "text": text, "lang": rng.choice(langs)}
        for i, text in enumerate(texts * 2)
    ]
    items = [
        (9, texts[0]),
        (10, texts[0]),
        (10, texts[0]),
        (11, texts[1][20:80]),
        (None, "same line"),
    ]
    items += [(1, "ONE!"), (2, None), (3, "..."), (4, "city ÉtÉ"), (5, "city été")]
    write_table(
        data_dir / "documents.parquet", docs, "doc_id bigint, text string, lang string"
    )
    benchmark_rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    write_table(
        data_dir / "benchmark.parquet", benchmark_rows, "item_id bigint, text string"
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, request, name, folder):
    (query, reference_sql), data_dir = CASES[name], request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(reference_sql).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)
