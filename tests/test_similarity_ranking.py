"""Sparse cosine, TF-IDF, dense top-k and ranking metrics against NumPy and plain Python."""

import math

import numpy as np


def test_cell_search_finds_most_neighbours(spark):
    from quarry.plans.embeddings import neighbours, neighbours_approx

    # Half of the vectors are made up around few directions, so that some cells are far larger than a block.
    rng = np.random.default_rng(4)
    near = np.eye(3, 12)[rng.integers(0, 3, 400)] + rng.normal(0, 0.05, (400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([near, rng.normal(size=(400, 12))]))]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    exact = {(r.vec_id, r.neighbour_id): r.score for r in neighbours(vectors, 5).collect()}
    rows = neighbours_approx(vectors, 5, block=16).collect()
    found = {(r.vec_id, r.neighbour_id): r.score for r in rows}
    assert len(found) == len(rows) == len(exact) == 4000
    shared = found.keys() & exact.keys()
    assert len(shared) >= 0.9 * len(exact)
    assert max(abs(found[x] - exact[x]) for x in shared) < 1e-9
    assert neighbours_approx(vectors.limit(0), 5).count() == 0
    assert neighbours_approx(vectors.limit(1), 5).count() == 0
