"""The working memory of the matrix helpers that run inside tasks."""

import tracemalloc

import numpy as np
import pytest

from shelfmatch.functions.matrices import SparseRows, SymmetricMatrixPacker


def run_with_peak_memory(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_column_that_every_row_uses_does_not_copy_the_matrix():
    random, size = np.random.default_rng(0), 65_000
    matrix = random.random((size, 40))
    weights = random.random(size)
    column = SparseRows(np.array([size]), np.arange(size), weights)
    product, peak = run_with_peak_memory(lambda: column.times(matrix))
    assert product[0] == pytest.approx(weights @ matrix, rel=1e-12)
    assert peak < matrix.nbytes / 4


def test_packing_a_triangle_takes_less_room_than_its_matrix():
    half = np.random.default_rng(0).random((600, 600))
    matrix = half + half.T
    packed, peak = run_with_peak_memory(lambda: SymmetricMatrixPacker(600).pack(matrix))
    assert np.array_equal(packed, matrix[np.tril_indices(600)])
    assert np.array_equal(SymmetricMatrixPacker(600).unpack(packed), matrix)
    assert peak < matrix.nbytes
