import numpy as np
import pytest

from crmlens.llm import similar_vectors
from crmlens.llm.similar_vectors import cells_within

KIND = "vec_id long, embedding array<double>, label int, links int"


def linked(rows, threshold):
    """Number of links and smallest reachable id of each row, from all pairs."""
    able = [(i, np.array(v, float), g) for i, v, g in rows if v and g is not None and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    pairs = [
        (a, b) for k, (a, v, g) in enumerate(able) for b, w, h in able[:k]
        if g == h and v.size == w.size and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (links[i], group[i]) for i in links}


@pytest.mark.parametrize(("size", "cell_rows"), [(5, 2048), (24, 16), (64, 2048)])
def test_finds_the_links_of_all_pairs(spark, monkeypatch, size, cell_rows):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)  # small cells are split and compared by parts
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size))
    near = centres[rng.integers(0, 12, 160)] + rng.standard_normal((160, size)) * 0.1 * rng.random((160, 1))
    vectors = [*near.tolist(), *near[:20].tolist(), *(3 * near[:5]).tolist()]
    rows = [(i, v, int(i % 7 > 0)) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * size, 1), (903, [float("nan")] * size, 1), (904, [None] * size, 1)]
    rows += [(905, vectors[0], None), (906, [1.0] * (size + 1), 1), (907, [1.0] * (size + 1), 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], KIND).repartition(3)
    found = similar_vectors.similar_vectors(table, 0.98).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked(rows, 0.98)


def test_empty_table(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], KIND)).count() == 0


def test_neighbouring_points_meet_in_one_cell():
    points = np.random.default_rng(0).uniform(-1, 1, (300, 3)) * 0.3
    rows, cells, home = cells_within(points, 0.1, 0.2)
    visited = [set(cells[rows == k].tolist()) for k in range(300)]
    own = {int(r): int(c) for r, c in zip(rows[home], cells[home], strict=True)}
    assert len(own) == 300
    for a in range(300):
        for b in range(a):
            if np.linalg.norm(points[a] - points[b]) <= 0.1:
                assert (own[a] in visited[b]) + (own[b] in visited[a]) == (2 if own[a] == own[b] else 1)
