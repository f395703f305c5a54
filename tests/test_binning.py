"""Test histogram cell counts against NumPy's searchsorted."""

from collections import Counter

import numpy as np

from coppice.operators.binning import MAX_BINS, Bins, count_cells
from coppice.runtime import create_local_df


def test_counts_rows_per_cell_without_python_udfs(spark, capsys):
    edges = np.arange(MAX_BINS - 1) / 3 - 2
    values = [
        *edges,
        *np.nextafter(edges, np.inf),
        *np.nextafter(edges, -np.inf),
        -0.0,
        np.inf,
        -np.inf,
        np.nan,
        None,
    ]
    bins = Bins(("wide", "narrow", "constant"), [edges, edges[5:8], edges[:0]])
    schema = "label int, wide double, narrow double, constant double"
    cells = count_cells(
        create_local_df(
            spark, [(1, *[value] * 3) for value in values], schema
        ).localCheckpoint(),
        bins,
    )
    cells.explain()
    assert "Arrow" not in capsys.readouterr().out
    expected = Counter(
        bytes(np.searchsorted(col_edges, value) for col_edges in bins.edges)
        for value in np.array(values, float)
    )
    assert {bytes(cell.bins): cell.rows for cell in cells.collect()} == expected
