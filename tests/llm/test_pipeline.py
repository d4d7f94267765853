"""Test the pipeline end to end: each stage applies its changes and preserves clean documents."""

from collections import Counter

from corpus import EDGE_CASE_TEXTS, make_documents, apply_random_edits, generate_text
from support import make_df, collect_rows

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed_spans string"


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [generate_text(seed, 80, 3_000) for seed in range(300)]
    block = "\n".join(generate_text(seed, 9) for seed in range(500, 506))
    long_text = generate_text(600, 200)
    passage = generate_text(601, 60)
    # "grobnik" is a synthetic toxic word.
    texts = [text if n % 5 else f"{text} grobnik" for n, text in enumerate(clean)]
    texts += [
        block,
        block,
        long_text,
        apply_random_edits(long_text, 0, 2),
        f"{generate_text(602, 70)} {passage}",
        f"{passage} {generate_text(603, 70)}",
    ]
    texts += EDGE_CASE_TEXTS[:3]
    records = [
        {
            "doc_id": n,
            "text": text,
            "source": f"s{n % 40}",
            "n_chars": text and len(text) or 0,
            "removed_spans": "own",
        }
        for n, text in enumerate(texts)
    ]
    docs = make_df(spark, records, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(300)]
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected = dict(enumerate(texts))
    changes_by_stage = [
        dict.fromkeys(range(0, 300, 5)),
        {301: None},
        {303: None},
        {305: generate_text(603, 70)},
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected = {
            n: changes.get(n, text)
            for n, text in expected.items()
            if changes.get(n, True)
        }
        rows = collect_rows(docs)
        assert docs.dtypes == [tuple(column.split()) for column in SCHEMA.split(", ")]
        assert {row["doc_id"]: row["text"] for row in rows} == expected
        assert all(
            row["n_chars"] == len(row["text"] or "") and row["removed_spans"] == "own"
            for row in rows
        )

    packed_chunks = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert {row["doc_id"] for row in packed_chunks} == expected.keys()
    assert all(row["bin_id"] is not None for row in packed_chunks)


def test_long_texts_duplicate_rows_and_null_ids_without_source_column(spark, tmp_path):
    long_text = "\n".join(generate_text(seed, 400) for seed in range(420))
    lines = f"{generate_text(1_000, 60)}\n{generate_text(1_001, 60)}"
    rows = [
        (1, long_text),
        (2, long_text.replace("\n", " ")),
        (3, lines),
        (3, lines),
        (None, lines),
        (4, None),
    ]
    docs = make_documents(spark, [*rows, (5, long_text)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    distinct = [rows[0], *rows[3:]]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, [[*rows, (5, long_text)], rows, distinct, distinct]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert Counter(hash(tuple(row)) for row in docs.collect()) == Counter(
            map(hash, expected)
        ), name
    chunk_counts = Counter(
        row.doc_id for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    )
    assert chunk_counts.pop(1) > 100 and chunk_counts == {3: 1, 4: 1, None: 1}


def test_empty_corpus(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
