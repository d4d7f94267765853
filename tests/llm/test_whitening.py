"""Test whitening against a NumPy reference computed on the full matrix."""

import math

import numpy as np
import pytest
from support import make_df, collect_rows

from cabtrace.llm import queries
from cabtrace.llm.whitening import (
    BlockConfig,
    Whitening,
    fit_whitening,
    identity_error,
    whiten,
)

SCHEMA = "vec_id bigint, embedding array<double>, whitened string, `block.key` string"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [math.nan] * 5,
    [0.0] * 4 + [-math.inf],
    [None] + [1.0] * 4,
]


def make_embeddings(spark, vectors):
    rows = [
        {"vec_id": n, "embedding": vector, "block.key": f"k{n}"}
        for n, vector in enumerate(vectors)
    ]
    return make_df(spark, rows, SCHEMA).repartition(7)


def reference_whitening(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and explained variance ratios, computed with SVD."""
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    return (u * signs * math.sqrt(len(matrix)))[:, :n_components], variance_ratios[
        :n_components
    ]


def test_matches_numpy_with_skewed_blocks_multiple_panels_and_large_mean(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 1e7
    matrix[100:230] = matrix[0]
    df = make_embeddings(spark, matrix.tolist() + INVALID_EMBEDDINGS)
    block_config = BlockConfig(block_bytes=1_000, panel_files=5)
    model = fit_whitening(df, 3, blocking=block_config)
    result = whiten(
        df, model, carry=["vec_id", "whitened", "block.key"], blocking=block_config
    )
    actual, (expected, variance_ratios) = collect_rows(
        result, "vec_id"
    ), reference_whitening(matrix, 3)
    assert result.columns == ["vec_id", "block.key", "whitened"] and model.n == 400
    assert [row["block.key"] for row in actual] == [f"k{n}" for n in range(400)]
    np.testing.assert_allclose([row["whitened"] for row in actual], expected, atol=1e-6)
    np.testing.assert_allclose(model.explained, variance_ratios)


def test_handles_tied_and_zero_variances_with_null_ids(spark):
    corners = [{"embedding": [x, y, 0.1]} for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 3
    df = make_df(spark, corners, SCHEMA)
    model = fit_whitening(df, 8)
    result = whiten(df, model)
    actual = np.array([row["whitened"] for row in collect_rows(result)])
    np.testing.assert_allclose(actual.T @ actual / 12, np.diag([1, 1, 0]), atol=1e-12)
    assert len(actual) == 12 and identity_error(result) == pytest.approx(1)


@pytest.mark.parametrize("size, components", [(5, 3), (0, 0)])
def test_loaded_model_matches_original_on_new_rows(spark, tmp_path, size, components):
    rng = np.random.default_rng(1)
    axes = rng.normal(size=(components, size)).T
    variances = rng.uniform(1, 2, components)
    model = Whitening(
        size, rng.normal(size=size), axes, variances, float(variances.sum())
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    new_vectors = rng.normal(size=(4, 5))
    np.testing.assert_equal(vars(loaded), vars(model))
    actual = collect_rows(
        whiten(make_embeddings(spark, new_vectors.tolist()), loaded), "vec_id"
    )
    expected = (new_vectors - model.mean) @ model.matrix if size else []
    np.testing.assert_allclose([row["whitened"] for row in actual], expected)


@pytest.mark.parametrize("vectors", [[], [None, [math.inf], [1e30]]])
def test_query_returns_no_rows_without_valid_embeddings(spark, tmp_path, vectors):
    make_embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_numpy(spark, sample_dir):
    rows = collect_rows(queries.table(spark, sample_dir, "embeddings"), "vec_id")
    x = (
        np.floor(1_024 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 100_000
    )
    expected, variance_ratios = reference_whitening(x.astype(float), 8)
    result = queries.whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    sorted_table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: sorted_table[name].to_numpy().reshape(len(x), 8)
        for name in result.columns
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(actual["whitened"], expected, atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, (len(x), 1))
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-10
    )
