"""Test contour integration against a dense eigensolver, and whitening against a NumPy reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfmatch.llm import feast, queries
from shelfmatch.llm.integer_vectors import quantize_to_longs
from shelfmatch.llm.whitening import Whitening
from tests.llm.corpora import CONFLICTING_COLUMNS

SPECTRA = {
    "even": np.linspace(1, 2, 60),
    "falling": 0.7 ** np.arange(30),
    "all equal": np.ones(40),
    "clustered": np.r_[5 + 1e-13 * np.arange(25), 2.0, 2.0, 1.0],
    "singular": np.r_[3.0, 1.0, np.zeros(20)],
    "single": np.array([7.0]),
}


def matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return basis * eigenvalues @ basis.T


def create_vector_df(spark, vectors):
    raw_df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<double>"
    )
    extra_cols = [
        lit("extra").alias(name)
        for name in [*CONFLICTING_COLUMNS, "whitened", "pos", "col"]
    ]
    return raw_df.coalesce(3).select(
        "vec_id", quantize_to_longs(col("embedding"), 1).alias("vector"), *extra_cols
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_eigenpairs_to_double_precision(name):
    matrix = matrix_with_spectrum(SPECTRA[name])
    expected = np.sort(SPECTRA[name][SPECTRA[name] > 0])[::-1]
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, 99, 1e-6)
    assert eigenvalues == pytest.approx(expected, abs=1e-13)
    assert matrix @ eigenvectors == pytest.approx(eigenvectors * eigenvalues, abs=1e-13)
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_counts_eigenvalues_above_any_shift():
    for matrix in (
        matrix_with_spectrum(SPECTRA["even"]),
        np.diag([1.5, 1.25, 1.75]),
        np.zeros((3, 3)),
    ):
        counter, eigenvalues = feast.EigenvalueCounter(matrix), np.linalg.eigvalsh(
            matrix
        )
        assert all(
            counter.above(shift) == (eigenvalues > shift).sum()
            for shift in (-1, 1.1, 1.25, 1.5, 1.9, 3)
        )


def test_contour_projection_attenuates_only_eigenvalues_outside_contour():
    projection = feast.contour_projection(
        np.diag([1.0, 4.8, 5.3, 7.0]), 5, 1, np.eye(4)
    )
    assert projection == pytest.approx(np.diag([0, 1, 1, 0]), abs=2e-5)


def test_raises_on_missing_eigenvalue():
    counter_matrix = np.diag([0.5, 0.6, 0.0])
    solver_matrix = np.diag([0.5, 0.1, 0.0])
    with pytest.raises(ArithmeticError, match="1 of the 2"):
        feast.eigenpairs_between(
            solver_matrix, feast.EigenvalueCounter(counter_matrix), 0.45, 0.65
        )


def test_report_matches_numpy_on_sample_data(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    x = np.floor(256 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
    unique_x = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_x.T, bias=True))
    expected = ((x - unique_x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-5:-1
    ]

    report = queries.whitened_embeddings(spark, str(data_root / "sf0.01"))
    report = report.orderBy("vec_id", "component").toArrow()
    actual = {
        name: report[name].to_numpy().reshape(len(x), 4) for name in report.column_names
    }
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].T
        == np.square(len(unique_x) * x - unique_x.sum(0)).sum(axis=1)
    ).all()
    assert (actual["n"] == len(unique_x)).all() and actual[
        "identity_error"
    ].max() < 1e-12


def test_fit_deduplicates_and_drops_invalid_vectors(spark):
    valid_vectors = [
        [3.0, 0.0],
        [3.0],
        [3.5, 0.25],
        [-3.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
    ]
    vectors_df = create_vector_df(
        spark, [*valid_vectors, None, [1.0, None], [math.nan], [0.0, 0.0, math.inf]]
    )
    whitening = Whitening.fit(vectors_df.union(vectors_df), 4)
    rows = whitening.transform(vectors_df).orderBy("vec_id").collect()
    assert whitening.centre.n == 5 and whitening.explained == pytest.approx([0.9, 0.1])
    assert [row.deviation for row in rows] == [225] * 4 + [25, 25, 0]
    assert np.array([row.whitened for row in rows]) / 2.5**0.5 == pytest.approx(
        np.array([[1, 0]] * 3 + [[-1, 0], [0, 1], [0, -1], [0, 0]])
    )
    assert {row.found for row in rows} == {"extra"}


def test_small_components_stay_accurate_with_large_offset_and_outlier(spark):
    x = np.floor(
        np.random.default_rng(1).normal(size=(300, 6)) * [90, 70, 50, 30, 20, 10]
    )
    x[0] += np.array([3, -2, 1, 5, 4, 1]) * 1e10
    vectors_df = create_vector_df(spark, (x + 2.0**50).tolist())
    whitening = Whitening.fit(vectors_df, 4)
    expected = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)[:4] ** 2 / 300
    assert whitening.components.values == pytest.approx(expected, rel=1e-6)
    assert whitening.identity_error < 1e-6
    assert {row.deviation for row in whitening.transform(vectors_df).collect()} == {
        None
    }


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[k, 2 * k, 5.0] for k in (1.0, 2.0, 7.0)], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    vectors_df = create_vector_df(spark, vectors)
    whitened = Whitening.fit(vectors_df, 4).transform(vectors_df).collect()
    assert [len(row.whitened) for row in whitened] == [components] * len(vectors)


@pytest.mark.parametrize(("kind", "offset"), [("float", 0.0), ("double", 2.0**30)])
def test_floating_point_vectors_are_not_truncated(spark, kind, offset):
    x = (
        np.round(np.random.default_rng(2).normal(size=(200, 3)) * [300, 100, 30])
        / 4_096
    )
    x = np.column_stack([x, x.sum(axis=1)])
    edge_cases = [x[0] + offset, [math.nan] * 4, [0.5, math.inf]]
    vectors = [
        np.asarray(vector).tolist()
        for vector in [*x + offset, *edge_cases, [None], None]
    ]
    vectors_df = spark.createDataFrame(
        enumerate(vectors), f"vec_id long, vector array<{kind}>"
    )
    whitening = Whitening.fit(vectors_df, 4)
    rows = whitening.transform(vectors_df).orderBy("vec_id").collect()
    assert len(rows) == 201 and rows.pop()[1:] == rows[0][1:]

    centred = x - x.mean(axis=0)
    expected = np.linalg.svd(centred, full_matrices=False).U[:, :3] * 200**0.5
    actual = np.array([row.whitened for row in rows])
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    assert [row.deviation for row in rows] == pytest.approx(
        np.square(200 * centred).sum(axis=1)
    )


@pytest.mark.parametrize(
    ("kind", "size"), [("long", 9), ("double", 9), ("long", 0), ("double", 0)]
)
def test_loaded_model_transforms_new_vectors_identically(spark, tmp_path, kind, size):
    def make_vectors(num_rows, element_type):
        vector_expr = f"cast(array(id * id, id % 4, 7 / (id + 1)) AS array<{element_type}>) AS vector"
        return spark.range(num_rows, numPartitions=1).selectExpr(vector_expr)

    fitted = Whitening.fit(make_vectors(size, kind), 2)
    fitted.save(spark, f"{tmp_path}/whitening")
    loaded = Whitening.load(spark, f"{tmp_path}/whitening")
    assert loaded.explained == fitted.explained
    for new_df in (make_vectors(20, "long"), make_vectors(20, "double")):
        assert repr(loaded.transform(new_df).collect()) == repr(
            fitted.transform(new_df).collect()
        )
