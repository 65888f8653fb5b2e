from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crmlens.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top digest and each leaf's proof, worked out level by level."""
    own, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[k] += ["".join(run[: at % 8]), "".join(run[at % 8 + 1 :])]
            own[k] = at // 8
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "_BLOCK", 8**block_levels)
    groups = {None: 1, "": 9, "a": 65, "z": 130, "é": 8}
    rows = [(k, g, f"{g}{k}") for g, n in groups.items() for k in range(n)]
    table = spark.createDataFrame(rows, "id long, part string, root string").repartition(4)
    table = table.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("part")))
    found = manifest.merkle_manifest(table, "id", "part", "leaf").withColumn("again", manifest.folded(F.col("leaf"), F.col("proof")))
    subroots = {g: tree([digest(f"{len(str(k))}:{k}" + ("-" if g is None else f"{len(g.encode())}:{g}")) for k in range(n)]) for g, n in groups.items()}
    root, upper = tree([s for s, _ in subroots.values()])
    want = {
        (k, g): (subroots[g][0], root, subroots[g][1][k] + above)
        for (g, n), above in zip(groups.items(), upper, strict=True) for k in range(n)
    }
    got = found.collect()
    assert {(r.id, r.part): (r.subroot, r.root, r.proof) for r in got} == want
    assert len(got) == len(rows) and all(r.again == root for r in got)


def test_changed_rows_do_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(k, "x") for k in range(20)], "id long, text string").withColumn("leaf", manifest.row_digest(F.col("text")))
    found = manifest.merkle_manifest(table, "id", "text", "leaf")
    changed = manifest.folded(manifest.row_digest(F.lit("y")), F.col("proof"))
    assert found.where(changed == F.col("root")).isEmpty()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    kind = "id long, part string, leaf string"
    table = spark.createDataFrame([(None, None, digest("b")), (None, None, digest("a")), (1, None, digest("c")), (1, None, digest("c"))], kind)
    found = manifest.merkle_manifest(table, "id", "part", "leaf").collect()
    first, second = sorted([digest("a"), digest("b")])
    assert len(found) == 4
    assert {r.root for r in found} == {digest(first + second + 2 * digest("c"))}
    assert manifest.merkle_manifest(table.limit(0), "id", "part", "leaf").count() == 0
