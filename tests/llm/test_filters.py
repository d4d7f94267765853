"""Test the repetition, URL and toxicity filters. All hosts, pages and toxic words are synthetic."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from corpus import EDGE_CASE_TEXTS, make_documents, generate_text, split_words
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, isnotnull, lit, repeat, when
from support import assert_same_rows, make_df, collect_rows

from cabtrace.llm import queries, recurrent, repetition, toxicity, url_filter

RULE_SCHEMA = "host string, path string, verdict string"


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated = {
        n + k
        for n in range(len(words) - 2)
        if trigram_counts[tuple(words[n : n + 3])] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def extract_metrics(rows):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return [tuple(row[name] for name in columns) for row in rows]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force_suffix_comparison(texts):
    def common_prefix_length(a, b):
        return next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )

    expected = [
        max(
            (
                common_prefix_length(text[a:], text[b:])
                for b in range(len(text))
                if b != a
            ),
            default=0,
        )
        for text in texts
        for a in range(len(text))
    ]
    words = np.array(sum(texts, []), np.int32)
    bounds = np.cumsum([0, *map(len, texts)])
    assert repetition.repeat_lengths(words, bounds).tolist() == expected


def test_repetition_query(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_rows(queries.repetition_verdicts(spark, sample_dir), "doc_id")
    assert extract_metrics(rows) == list(map(base_measures, texts))
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_repetition_thresholds_and_edge_case_rows(spark):
    def make_repeat(length, gap):
        return f"{generate_text(1, length)} {generate_text(2, gap)} {generate_text(1, length)}"

    texts = [
        make_repeat(15, 70),
        make_repeat(15, 69),
        make_repeat(200, 2_000),
        make_repeat(201, 2_000),
        make_repeat(9, 32),
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(3, 200_000, vocabulary=50), texts[0]]
    docs = make_documents(spark, texts).withColumns(
        {"kept": lit("x"), "n_words": lit("y")}
    )
    rows = collect_rows(
        repetition.evaluate_repetition(docs, carry=["doc_id", "kept", "n_words"]),
        "doc_id",
    )
    assert extract_metrics(rows) == list(map(base_measures, texts))
    actual = [
        (
            row["n_maximal_repeats"],
            row["covered_words"],
            row["longest_repeat"],
            row["kept"],
        )
        for row in rows
    ]
    assert actual[:6] == [
        (2, 30, 15, True),
        (2, 30, 15, False),
        (2, 400, 200, True),
        (2, 402, 201, False),
        (0, 0, 9, True),
        (0, 0, 0, False),
    ]
    assert repetition.evaluate_repetition(docs.limit(0)).count() == 0


def make_pages(spark, rows):
    """Build a pages DataFrame from URLs or (URL, linked hosts) tuples."""
    pairs = [row if isinstance(row, tuple) else (row, None) for row in rows]
    records = [
        {
            "page_id": n,
            "url": url,
            "html": hosts
            and "".join(f"<A class=x HREF='https://{host}/'>" for host in hosts),
        }
        for n, (url, hosts) in enumerate(pairs)
    ]
    return make_df(spark, records, "page_id bigint, url string, html string")


def make_rules(spark, rows=queries.URL_RULES):
    return make_df(
        spark,
        [dict(zip(("host", "path", "verdict"), row)) for row in rows],
        RULE_SCHEMA,
    )


def test_url_query_rule_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.RULE_VERDICTS_SQL).to_arrow_table()
    result = queries.url_verdicts(spark, sample_dir)
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    assert_same_rows(
        result.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert {row.verdict for row in result.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_rule_matching_and_edge_case_urls(spark):
    cases = {
        "http://WWW.Example.COM/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "https://É.net/fr/x://y": ("É.net", "/fr/x://y", "net/fr/", "block"),
        "https://internet/fr/": ("internet", "/fr/", None, "allow"),
        "https://a.net:80/fr/\n": ("a.net:80", "/fr/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_pages(spark, cases).withColumn("host", lit(1))
    result = url_filter.filter_urls(
        pages.union(pages), make_rules(spark), carry=["page_id", "host"]
    )
    actual = collect_rows(
        result.select("page_id", "host", "path", "rule", "verdict"), "page_id"
    )
    assert [tuple(row.values())[1:] for row in actual] == [
        case for case in cases.values() for _ in range(2)
    ]
    assert url_filter.filter_urls(pages.limit(0), make_rules(spark)).count() == 0


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = make_pages(
        spark,
        [
            ("http://good.test/", ["endorsed.org"]),
            ("http://bad.test/", ["victim.org"]),
            ("http://promoter.org/", ["bad.test", "bad.test", "promoter.org"]),
            ("http://feeder.org/", ["PROMOTER.org"]),
            ("http://endorsed.org/", ["big-casino.org"]),
            "http://victim.org/",
            "http://casinos.org/",
        ],
    )
    rules = make_rules(spark, [("good.test", "/", "allow"), ("bad.test", "/", "block")])
    rows = collect_rows(url_filter.filter_urls(pages, rules, ["casino"]), "page_id")
    assert [row["verdict"] for row in rows] == [
        "allow",
        "block",
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert [row["distrust"] for row in rows] == pytest.approx(
        [0.85**2, 1, 0.85, 0.85**2, 0.85, 0, 0]
    )


def test_high_in_degree_seed_blocks_linking_hosts_and_their_hub(spark):
    linking_hosts = [f"linker{n}.org" for n in range(2_000)]
    rows = [
        ("http://hub.org/", linking_hosts),
        ("http://news.org/", ["linker0.org", "a.org", "b.org"]),
    ]
    rows += [
        "http://bad.test/",
        *((f"http://{host}/", ["bad.test"]) for host in linking_hosts),
    ]
    pages = make_pages(spark, rows)
    rules = make_rules(spark, [("bad.test", "/", "block")])
    hub, news, *others = collect_rows(url_filter.filter_urls(pages, rules), "page_id")
    assert (
        hub["distrust"] == pytest.approx(0.85**2, abs=1e-3)
        and hub["verdict"] == "block"
    )
    assert news["distrust"] > 0 and news["verdict"] == "allow"
    assert [row["verdict"] for row in others] == ["block"] * 2_001


def test_propagation_matches_personalised_pagerank(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((30, 30)) < 0.15) & ~np.eye(30, dtype=bool)
    seed_scores = rng.random((2, 30)) * (rng.random((2, 30)) < 0.2)
    links = make_df(
        spark,
        [{"source": f"{a:02}", "target": f"{b:02}"} for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds = [
        {"host": f"{n:02}", "trust": trust, "distrust": distrust}
        for n, (trust, distrust) in enumerate(seed_scores.T)
    ]
    seeds = make_df(spark, seeds, "host string, trust double, distrust double")
    rows = collect_rows(
        url_filter.propagate_scores(
            links, seeds, url_filter.PropagationConfig(damping=0.4, tolerance=1e-4)
        )
    )
    for name, edges, seed_vector in zip(
        ("trust", "distrust"), (adjacency, adjacency.T), seed_scores
    ):
        transitions = 0.4 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        actual = np.bincount(
            [int(row["host"]) for row in rows], [row[name] for row in rows], 30
        )
        assert actual == pytest.approx(
            np.linalg.solve(np.eye(30) - transitions.T, seed_vector), abs=1e-3
        )
    exposure_matrix = (
        0.4
        * (1 - seed_scores[1])[:, None]
        * adjacency
        / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    )
    actual = np.bincount(
        [int(row["host"]) for row in rows], [row["exposure"] for row in rows], 30
    )
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(30) - exposure_matrix, seed_scores[1]), abs=1e-3
    )


def test_url_query_on_linked_pages_matches_dense_linear_solve(spark, tmp_path):
    rng = np.random.default_rng(4)
    tiers = np.arange(40) // 10
    adjacency = (rng.random((40, 40)) < 0.15) & (tiers[:, None] + 1 == tiers)
    is_trusted = np.arange(40) < 3
    is_blocked = np.arange(40) >= 34
    hosts = [
        f"h{n}.{'com' if is_trusted[n] else 'net' if is_blocked[n] else 'org'}"
        for n in range(40)
    ]
    rows = [
        (f"http://{host}/fr/", [*np.compress(row, hosts)] or None)
        for host, row in zip(hosts, adjacency)
    ]
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_rows(queries.url_verdicts(spark, str(tmp_path)), "page_id")

    forward, backward = (
        0.85 * edges / np.maximum(edges.sum(axis=1), 1)[:, None]
        for edges in (adjacency, adjacency.T)
    )
    systems = (
        (forward.T, is_trusted),
        (backward.T, is_blocked),
        (forward * ~is_blocked[:, None], is_blocked),
    )
    trust, distrust, exposure = scores = [
        np.linalg.solve(np.eye(40) - matrix, seed) for matrix, seed in systems
    ]
    for name, expected in zip(("trust", "distrust", "exposure"), scores):
        assert [row[name] for row in actual] == pytest.approx(expected, abs=1e-3)
    link_blocked = (
        (np.maximum(distrust, exposure) >= 0.5)
        & (distrust > trust)
        & ~is_trusted
        & ~is_blocked
    )
    assert link_blocked.sum() > 3 and [row["verdict"] == "block" for row in actual] == [
        *(is_blocked | link_blocked)
    ]


def test_explicit_seeds_conflicting_rules_and_link_at_end_of_long_page(spark):
    pages = make_pages(
        spark,
        [("http://fan.org/", ["listed.org"]), "http://casino.org/", "http://tie.org/"],
    )
    pages = pages.withColumn(
        "html", concat(repeat(lit("<p>filler</p>"), 200_000), "html")
    )
    seed_rows = [
        {"host": "LISTED.org", "distrust": 1.0},
        {"host": "casino.org", "trust": 1.0},
        {"trust": 1.0},
    ]
    seeds = make_df(spark, seed_rows * 2, "host string, trust double, distrust double")
    conflicting_rules = make_rules(
        spark, [("tie.org", "/", "allow"), ("tie.org", "/", "block")]
    )
    rows = collect_rows(
        url_filter.filter_urls(pages, conflicting_rules, ["casino"], seeds=seeds),
        "page_id",
    )
    assert [row["verdict"] for row in rows] == ["block", "allow", "block"] and rows[0][
        "exposure"
    ] == 0.85


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = recurrent.ForwardPass(
        weights, inputs, training=True
    ).gradients(grad_logits)
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = recurrent.ForwardPass(weights, inputs).logits @ grad_logits
            values[index] += 1e-7
            numerical_grad = (
                recurrent.ForwardPass(weights, inputs).logits @ grad_logits - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def make_toxic_text(text, seed, toxic_word="grobnik"):
    rng, words = random.Random(seed), text.split()
    words.insert(
        rng.randrange(len(words)), toxic_word + rng.choice(["", "s", "ish", "!"])
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(seed, 60, 500)
            if seed % 4
            else make_toxic_text(generate_text(seed, 60, 500), seed)
        )
        for seed in range(400)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(400)]
    labels += [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 1, "toxic": None},
        {"doc_id": None, "toxic": 1},
        {"doc_id": 400, "toxic": 1},
    ]
    return toxicity.train_toxicity(
        make_documents(spark, [*texts, None]),
        make_df(spark, labels, "doc_id bigint, toxic int"),
    )


def test_detects_single_toxic_word_anywhere_in_long_text_and_with_unseen_suffix(model):
    clean = generate_text(1_000, 20_000, 500)
    texts = [
        clean,
        f"GROBNIK {clean}",
        f"{clean} grobnik",
        make_toxic_text(clean, 1),
        f"{generate_text(1_001, 40, 500)} grobnikery",
    ]
    assert (model.scores(pa.array(texts)) >= 0.3).tolist() == [
        False,
        True,
        True,
        True,
        True,
    ]


def reference_logit(weights, window: list[np.ndarray]) -> float:
    """Compute the network's logit for a single window, one word at a time."""
    direction_states = []
    for direction, step in (("forward", 1), ("backward", -1)):
        states = [np.zeros(len(weights["query"]))]
        for word in window[::step]:
            input_proj = np.split(weights[f"{direction}_input"] @ word, 3)
            hidden_proj = np.split(weights[f"{direction}_state"] @ states[-1], 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        direction_states.append(states[1:][::step])
    states = np.hstack(direction_states)
    attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["query"])
    return (
        np.average(states, axis=0, weights=attention) @ weights["output"]
        + weights["bias"][0]
    )


def test_scores_match_sliding_window_reference(model):
    def featurize(word: str) -> np.ndarray:
        return model.vectors(toxicity._Words.of(pa.array([word])), model.evidence)[
            :, 0
        ].astype(float)

    texts = [
        None,
        *(generate_text(size, size, 500) for size in (1, 32, 33, 56)),
        make_toxic_text(generate_text(9, 130, 500), 0),
    ]
    expected = []
    for text in texts:
        words = [
            *map(featurize, split_words(text)),
            *[featurize("")] * (32 - len(split_words(text))),
        ]
        starts = {*range(0, len(words) - 32, 24), len(words) - 32}
        logits = np.array(
            [
                reference_logit(model.weights, words[start : start + 32])
                for start in starts
            ]
        )
        power_sum = np.sum((1 + np.exp(-logits)) ** -4)
        pooled_features = [
            logits.max(),
            np.log1p(power_sum),
            np.sqrt(power_sum / len(logits)),
            1,
        ]
        expected.append(1 / (1 + np.exp(-model.head @ pooled_features)))
    assert model.scores(pa.array(texts * 2)) == pytest.approx(expected * 2, rel=1e-3)


def test_toxicity_scoring_handles_edge_case_rows(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, (None, "grobnik")]).withColumns(
        {"score": lit("x"), "predicted": lit(1)}
    )
    rows = collect_rows(
        toxicity.score_toxicity(docs, model, carry=["doc_id", "score"]), "doc_id"
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["predicted"] for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert_same_rows(toxicity.drop_toxic(docs, model), docs.where("doc_id IS NOT NULL"))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained = toxicity.train_toxicity(
        make_documents(spark, ["a text"]),
        make_df(spark, [], "doc_id bigint, toxic int"),
    )
    assert untrained.scores(pa.array(["a text", None])) == pytest.approx([0.1, 0.1])


def test_toxicity_query_on_held_out_labels(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    assert len(scores) == pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    labelled = scores.join(labels, "doc_id", join_type="inner").to_pandas()
    toxic, clean = (
        labelled[labelled.held_out & (labelled.toxic == label)] for label in (1, 0)
    )
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.85
    assert toxic.predicted.mean() > 0.6 and clean.predicted.mean() < 0.04
