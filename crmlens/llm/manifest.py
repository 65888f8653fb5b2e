"""Merkle manifests: one digest that vouches for every row of a data set, and a proof for each row.

Rows are the leaves of one tree per group, in order; up to eight neighbouring nodes
have a parent, the digest of their digests. The groups' top nodes are the leaves of
the tree that ends in the root.

The trees are worked out by time-forward processing. Nodes are labelled so that each
comes after its children. A priority queue ordered by label holds the digests on
their way to parents, so a node finds all of its children's at the front when its
turn comes. A second sweep in reversed order sends the rest of each proof from
parents back to children. Inside a block of 4,096 neighbouring leaves the queue is a
heap; between blocks it is a written table that Spark orders by the next block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlens.operators.ordering import with_global_position
from crmlens.session import fresh_dir, ship_code

WIDTH = 8
BLOCK_LEVELS = 4  # a block is a tree of so many levels above its leaves
_BLOCK = WIDTH**BLOCK_LEVELS
_LEVEL = 1 << 40  # labels of one level lie together, those of the next above them


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values, each with its length, so that no value can pass for two."""
    texts = [c.cast("string") for c in columns]
    known = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(k, F.lit("-")) for k in known)).cast("binary"), 256)


def raise_digests(leaves: Sequence[str], levels: int) -> tuple[str, dict[int, list[str]]]:
    """The digest ``levels`` above a block's ``leaves``, and the children's digests of each node below it."""
    children: dict[int, list[str]] = {}
    queue = [(_LEVEL + at // WIDTH, at, digest) for at, digest in enumerate(leaves)] if levels else []
    top = leaves[0]
    while queue:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        children[label] = received
        top = sha256("".join(received).encode()).hexdigest()
        level, at = divmod(label, _LEVEL)
        if level < levels:
            heapq.heappush(queue, ((level + 1) * _LEVEL + at // WIDTH, at, top))
    return top, children


def leaf_proofs(children: dict[int, list[str]], levels: int, above: list[str], leaves: int) -> list[list[str]]:
    """The proof of each leaf: per level the digests left and right of its own node, then what is ``above`` the block."""
    proofs = [above] * leaves
    queue = [(-levels * _LEVEL, above)] if levels else []
    while queue:
        label, rest = heapq.heappop(queue)
        level, at = divmod(-label, _LEVEL)
        joined = "".join(children[-label])
        for k in range(len(joined) // 64):
            proof = [joined[: 64 * k], joined[64 * (k + 1) :], *rest]
            if level > 1:
                heapq.heappush(queue, (-((level - 1) * _LEVEL + at * WIDTH + k), proof))
            else:
                proofs[at * WIDTH + k] = proof
    return proofs


def _levels(nodes: int) -> int:
    """How many levels a tree has above ``nodes`` leaves, but no more than a block."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // WIDTH), levels + 1
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[pa.RecordBatch]]]:
    """The rows of one tree and block after the other: tree, place of the block's first node, rows."""
    current, held = None, []
    for batch in batches:
        blocks = list(zip(batch["tree"].to_pylist(), (p // _BLOCK for p in batch["place"].to_pylist()), strict=True))
        start = 0
        for at, block in enumerate(blocks):
            if block != current:
                if at > start:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield current[0], current[1] * _BLOCK, held
                current, held, start = block, [], at
        if start < len(blocks):
            held.append(batch.slice(start))
    if held:
        yield current[0], current[1] * _BLOCK, held


def _values(rows: list[pa.RecordBatch], column: str) -> list:
    return [v for batch in rows for v in batch[column].to_pylist()]


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top node of each block, which is a node of the next layer."""
    for tree, first, rows in _blocks(batches):
        size = rows[0]["size"][0].as_py()
        top, _ = raise_digests(_values(rows, "digest"), _levels(size))
        columns = [pa.array([x], k) for x, k in ((tree, pa.string()), (first // _BLOCK, pa.int64()), (-(-size // _BLOCK), pa.int64()), (top, pa.string()))]
        yield pa.record_batch(columns, ["tree", "place", "size", "digest"])


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of a block's nodes. Before them comes a row without a digest that brings what is above the block."""
    for _, _, rows in _blocks(batches):
        above = rows[0]["proof"][0].as_py()
        rows[0] = rows[0].slice(1)
        digests = _values(rows, "digest")
        levels = _levels(next(r["size"][0].as_py() for r in rows if r.num_rows))
        proofs = leaf_proofs(raise_digests(digests, levels)[1], levels, above, len(digests))
        at = 0
        for batch in rows:
            for start in range(0, batch.num_rows, 512):
                part = batch.select(["tree", "place", "row"]).slice(start, 512)
                texts = pa.array(proofs[at : at + part.num_rows], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["tree", "place", "row", "proof"])
                at += part.num_rows


_NODES = "tree string, place long, size long, digest string"


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Each block in one task, its rows in order."""
    return nodes.repartition("tree", F.floor(F.col("place") / _BLOCK)).sortWithinPartitions("tree", "place", "digest")


def _trees(leaves: DataFrame, largest: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(tree, top)`` of each tree and ``(tree, place, row, proof)`` of each leaf.

    ``leaves`` are (tree, place, size, digest, row): the row is carried along, ``size`` counts the
    leaves of the tree, and ``largest`` those of the largest one.
    """
    spark, layers = leaves.sparkSession, [leaves]
    while len(layers) == 1 or largest > 1:
        path = f"{folder}/{len(layers)}"
        _in_blocks(layers[-1].select("tree", "place", "size", "digest")).mapInArrow(_climb, _NODES).write.parquet(path)
        layers.append(spark.read.schema(_NODES).parquet(path).withColumn("row", F.lit(None).cast("boolean")))
        largest = -(-largest // _BLOCK)
    proofs = layers[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"))
    for layer in reversed(layers[:-1]):
        above = proofs.select("tree", (F.col("place") * _BLOCK).alias("place"), "proof")
        received = layer.unionByName(above, allowMissingColumns=True)
        kinds = StructType([*(layer.schema[c] for c in ("tree", "place", "row")), above.schema["proof"]])
        proofs = _in_blocks(received).mapInArrow(_descend, kinds)
    return layers[-1].select("tree", F.col("digest").alias("top")), proofs


def merkle_manifest(rows: DataFrame, order_col: str, group_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: the top digest of its group, that of all groups, and the row's proof.

    ``digest_col`` holds each row's own digest (see ``row_digest``). All columns of ``rows`` are carried
    along, so leave out what need not stand beside the proofs. Within a group rows are ordered by
    ``order_col``, nulls first and equal ones by their digests; repeated rows are leaves of their own. A
    null group is a group and comes first, the others follow by their bytes. ``proof`` lists, level by level
    up to the root, the digests left and right of the own node, each side as one text. An empty table has
    no root and gives no rows. Columns named like the three added ones are replaced.
    """
    spark = rows.sparkSession
    ship_code(spark)
    folder = fresh_dir(spark, "manifest")
    given = rows.drop("subroot", "root", "proof")
    # A null group becomes an empty name, before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    digested = given.select(
        tree.alias("tree"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"), F.struct("*").alias("row")
    )
    digested.write.parquet(f"{folder}/rows")  # sorting reads its input twice
    written = spark.read.schema(digested.schema).parquet(f"{folder}/rows")
    numbered = with_global_position(written, [F.col("tree"), F.col("order").asc_nulls_first(), F.col("digest")], "at")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    trees.write.parquet(f"{folder}/sizes")
    trees = spark.read.schema(trees.schema).parquet(f"{folder}/sizes")
    leaves = numbered.join(trees, "tree").withColumn("place", F.col("at") - F.col("first"))
    largest, groups = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    tops, proofs = _trees(leaves.select("tree", "place", "size", "digest", "row"), largest or 0, f"{folder}/groups")

    ranked = with_global_position(tops, [F.col("tree")], "at")
    last = ranked.select(
        F.lit("").alias("tree"), (F.col("at") - 1).alias("place"), F.lit(groups).cast("long").alias("size"),
        F.col("top").alias("digest"), F.struct(F.col("tree").alias("group"), "top").alias("row"),
    )
    end, upper = _trees(last, groups, f"{folder}/root")
    root = end.first()
    ends = upper.select(F.col("row.group").alias("tree"), F.col("row.top").alias("subroot"), F.col("proof").alias("upper"))
    return proofs.join(ends, "tree").select(
        "row.*", "subroot", F.lit(root and root.top).cast("string").alias("root"), F.concat("proof", "upper").alias("proof")
    )


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with ``proof``. Another root than the manifest's shows a changed row."""
    levels = F.filter(F.transform(proof, lambda left, k: F.struct(left.alias("left"), F.get(proof, k + 1).alias("right"), k.alias("k"))), lambda p: p.k % 2 == 0)
    return F.aggregate(levels, digest, lambda own, p: F.sha2(F.concat(p.left, own, p.right).cast("binary"), 256))
