import numpy as np

from crmlens.llm.neighbours import VantagePointTree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def by_hand(rows, query_ids, k):
    out = set()
    for q in query_ids:
        vector = next(np.array(v, float) for i, v in rows if i == q)
        away = sorted((float(np.sqrt(((np.array(v, float) - vector) ** 2).sum())), i) for i, v in rows if i != q and len(v) == len(vector))
        out |= {(q, r + 1, i, round(d, 9)) for r, (d, i) in enumerate(away[:k])}
    return out


def test_exact_search_over_odd_rows(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + 0.2 * rng.normal(size=6)).astype("f4").tolist()) for i in range(900)]
    rows += [(i, [1.0] * 6) for i in range(900, 1300)] + [(1400, [1.0, 2.0]), (1401, [2.0, 2.0])]
    odd = [(2000, None), (2100, [0.0] * 6), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), shard_rows=300).collect()
    want = by_hand(rows, [i for i, _ in rows if i % 100 == 0], 10)
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got} == want and len(got) == len(want)
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0


def test_relaxed_search_finds_most():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8))
    tree, queries = VantagePointTree(np.arange(6000), vectors), np.arange(0, 6000, 100)
    exact, relaxed = (tree.nearest(queries, vectors[queries], 10, f)[0] for f in (1.0, 0.7))
    hits = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact.tolist(), relaxed.tolist(), strict=True)])
    assert 0.9 <= hits
