"""Check that the SVD multiplies rows in bounded slices regardless of batch size."""

import numpy as np
import pytest

from shelfmatch.operators.svd import TruncatedSvd
from shelfmatch.operators.vector_table import VectorTable

NUM_ROWS = 3_000


@pytest.mark.parametrize("budget", [None, 0])
def test_rows_are_multiplied_in_slices(spark, monkeypatch, budget):
    original_multiplier = VectorTable.multiplier

    def make_bounded_multiplier(table, *args, **kwargs):
        multiply = original_multiplier(table, *args, **kwargs)

        def multiply_with_size_check(operands):
            if len(operands) > 1_024:
                raise MemoryError(f"{len(operands)} rows were multiplied at once")
            return multiply(operands)

        return multiply_with_size_check

    monkeypatch.setattr(VectorTable, "multiplier", make_bounded_multiplier)
    entries = "array((id % 7 AS index, 1D AS weight), (7 + id % 5 AS index, id / 999 AS weight))"
    sparse_df = spark.range(0, NUM_ROWS, 1, 1).selectExpr("id", f"{entries} AS entries")
    ids = np.arange(NUM_ROWS)
    dense = np.zeros((NUM_ROWS, 12))
    dense[ids, ids % 7], dense[ids, 7 + ids % 5] = 1, ids / 999

    model = TruncatedSvd.fit(sparse_df, ["id"], 6, budget=budget)
    assert model.singular_values == pytest.approx(np.linalg.svd(dense).S[:6], rel=1e-5)
