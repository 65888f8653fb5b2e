"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Texts with one and the same set form a class and are searched once. For the rest,
a set's hashes are cut at fixed borders into more parts than two similar sets can
differ in, so similar sets agree in a whole part. An index list holds the sets that
share a part, with their size and the number of hashes before that part. Both
numbers bound how much two sets can still share, and rule out most pairs of a list.
Similar sets agree in more than one part, the more the larger they are. So a set in
too few lists has no partner, and a pair that meets in too few is not compared.

Most answers follow from others. First each set is compared with one likely
partner: the head of most of its lists, which is the set that is in the most lists. Sets linked that way are one component,
and what they are linked with need not be found again: only pairs from
different components are compared after that, and no list is paired in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.llm.samples import in_parts, small_batches
from crmlens.llm.shingles import mix, shingle_set
from crmlens.session import fresh_dir, shared_dir, ship_code, shuffles_removed

_SKETCH_WORDS = 8
# Ids sent to all tasks at most, eight bytes each.
_BROADCAST_IDS = 1_000_000
# Keys are gathered in so many passes over the texts, since those of one pass lie on disk at once.
_INDEX_PASSES = 2
_LARGEST_SET = 1 << 40


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar if ``of * |both| >= share * |either|``."""

    words: int = 5
    share: int = 80
    of: int = 100

    def borders(self, largest: int) -> list[int]:
        """The smallest size of each size class; similar sets lie in one class or in neighbouring ones."""
        out = [1]
        while out[-1] <= largest:
            out.append(out[-1] * self.of // self.share + 1)
        return out

    def difference(self, a: int | Column, b: int | Column) -> int | Column:
        """How many hashes at most only one of two similar sets of these sizes has."""
        room = (self.of - self.share) * (a + b)
        return F.floor(room / F.lit(self.of + self.share)) if isinstance(room, Column) else room // (self.of + self.share)


def _cuts(hashes: np.ndarray, rule: Similarity, borders: list[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """The ways a set is cut, one for each size class that partners may lie in.

    Each is the class, the number of parts, the part of each hash, where the filled parts start, and in how many
    parts, empty ones included, a partner agrees at least.
    """
    own = int(np.searchsorted(borders, hashes.size, "right")) - 1
    for size_class in (own, own + 1):
        if size_class > own and hashes.size * rule.of // rule.share < borders[size_class]:
            continue
        top = borders[size_class + 1] - 1
        most = rule.difference(top, top)
        if not most:
            continue  # only equal sets are similar here
        spare = 2 + most // 16  # parts that may be empty in both sets
        parts = most + 1 + spare
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        # A partner agrees in all parts but as many as the two can differ in.
        yield size_class, parts, part, starts, parts - rule.difference(hashes.size, min(top, hashes.size * rule.of // rule.share))


def fewest_shared(hashes: np.ndarray, rule: Similarity, borders: list[int]) -> int:
    """How many keys of ``part_keys`` a set has in common with any other that is similar, at least."""
    return max(1, min((agreed - (parts - starts.size) for _, parts, _, starts, agreed in _cuts(hashes, rule, borders)), default=1))


def part_keys(hashes: np.ndarray, rule: Similarity, borders: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's parts, and the number of its hashes before each, for all partners it may have."""
    keys, before = [], []
    for size_class, parts, part, starts, agreed in _cuts(hashes, rule, borders):
        content = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
        place = part[starts]
        if parts - starts.size >= agreed:  # then an empty part may be all that the two agree in
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), place)
            place, content = np.append(place, empty), np.append(content, np.zeros(empty.size, np.uint64))
            starts = np.append(starts, np.searchsorted(part, empty))
        keys.append(mix(content ^ mix(place * np.uint64(1024) + np.uint64(size_class))))
        before.append(starts)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(before)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """Parities of 512 groups of hashes. Two sets differ in at least as many hashes as in parities."""
    odd = np.bincount((hashes & np.uint64(64 * _SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * _SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _parities_apart(a: Column, b: Column) -> Column:
    return sum(F.bit_count(F.get(a, k).bitwiseXOR(F.get(b, k))) for k in range(_SKETCH_WORDS))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (``a``, ``b``): the smallest node each one reaches.

    Every node points to a smaller one or to itself. In each round it takes over the smallest pointer two steps
    ahead of it and its neighbours, and hands it on to the node that it pointed to, so that whole groups
    join at once: long chains take few rounds.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:  # pointers only ever get smaller
            return labels
        before = total
        ahead = labels.join(labels.select(F.col("node").alias("component"), F.col("component").alias("top")), "component")
        near = both.join(ahead.select(F.col("node").alias("b"), "top"), "b").groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near"))
        own = F.struct("node", F.least("near", "top").alias("component"))
        passed = F.struct(F.col("component").alias("node"), F.col("near").alias("component"))
        offers = ahead.join(near, "node").select(F.inline(F.array(own, passed)))
        labels = offers.groupBy("node").agg(F.min("component").alias("component")).checkpoint()


def similar_documents(docs: DataFrame, rule: Similarity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per row: the size of its set and the smallest id reachable by links.

    Null and empty texts and texts without words have no shingles and reach only themselves. Rows that
    repeat an id are one document with several texts. Rows without an id are returned without a
    component and link nothing. Other columns play no part.
    """
    spark = docs.sparkSession
    ship_code(spark)
    small_batches(spark)
    folder = fresh_dir(spark, "similar-documents")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    borders = rule.borders(_LARGEST_SET)

    def keep(df: DataFrame, name: str) -> DataFrame:
        with shuffles_removed(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def among(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        """``rows`` joined with ``doc`` of ``ids``. The rows are large and stay where they are, unless the ids are very many."""
        ids = ids.select("doc").distinct()
        return rows.join(F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids, "doc", how)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [shingle_set(t.as_py(), rule.words) for t in batch.column(1)]
            prints = [np.array([mix(s).sum(), mix(s ^ np.uint64(0xABCDEF)).sum()], np.uint64).view(np.int64) for s in sets]
            first, second = (pa.array([int(p[k]) for p in prints], pa.int64()) for k in (0, 1))
            fewest = pa.array([fewest_shared(s, rule, borders) if s.size else 1 for s in sets], pa.int64())
            columns = [batch.column(0), pa.array([s.size for s in sets], pa.int64()), first, second, fewest]
            yield pa.record_batch(columns, ["doc", "n", "first", "second", "fewest"])

    members = keep(texts.mapInArrow(measure, "doc long, n long, first long, second long, fewest long"), "members")
    filled = members.where("n > 0 and doc is not null")
    classes = filled.groupBy("n", "first", "second").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("copies"))
    several = classes.where("copies > 1").drop("copies")
    copies = keep(filled.join(several, ["n", "first", "second"]).where("doc <> head").select("doc", "head").distinct(), "copies")

    def index(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 256):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes = shingle_set(text.as_py(), rule.words)
                if hashes.size:
                    keys, before = part_keys(hashes, rule, borders)
                    due = keys % np.uint64(_INDEX_PASSES) == turn
                    keys, before = keys[due], before[due]
                    rows.append((keys.view(np.int64), np.full(keys.size, doc), np.full(keys.size, hashes.size), before))
            if rows:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["key", "doc", "n", "before"])

    single = among(texts.where("doc is not null"), copies, "left_anti")
    ordered = Window.partitionBy("key").orderBy("n", "before", "doc")
    for turn in range(_INDEX_PASSES):
        parts = single.mapInArrow(functools.partial(index, turn=turn), "key long, doc long, n long, before long")
        entries = parts.select("*", F.lag("doc").over(ordered).alias("previous"), F.lead("doc").over(ordered).alias("following"))
        entries = entries.where("previous is not null or following is not null")
        keep(entries.select("key", "doc", "n", "before"), f"shared/turn={turn}")
    shared = spark.read.parquet(f"{folder}/shared").drop("turn")
    fewest = members.groupBy("doc").agg(F.min("fewest").alias("fewest"))
    met = shared.groupBy("doc").count().join(fewest, "doc").where("count >= fewest")
    hopeful = keep(met.select("doc", "fewest"), "hopeful")
    lists = keep(among(shared, hopeful, "left_semi"), "lists")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [shingle_set(t.as_py(), rule.words) for t in batch.column(1)]
            sketch = pa.array([_sketch(s).tolist() for s in sets], pa.list_(pa.int64()))
            columns = [batch.column(0), pa.array([s.size for s in sets], pa.int64()), sketch, pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.record_batch(columns, ["doc", "n", "sketch", "hashes"])

    sets = keep(among(texts, hopeful, "left_semi").mapInArrow(sets_of, "doc long, n long, sketch array<long>, hashes binary"), "sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.intersect1d(x, y, assume_unique=True).size
                linked.append(rule.of * both >= rule.share * (x.size + y.size - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar. Sketches rule out most others before whole sets are moved."""

        def side(among: DataFrame, column: str, *values: str) -> DataFrame:
            return among.select(F.col("doc").alias(column), *(F.col(v).alias(f"{column}_{v}") for v in values))

        def only(paired: DataFrame, column: str) -> DataFrame:
            """The sets that ``paired`` names in ``column``, so that others need not be moved."""
            return among(sets, paired.select(F.col(column).alias("doc")), "left_semi")

        narrow = pairs.join(side(sets, "a", "n", "sketch"), "a").join(side(sets, "b", "n", "sketch"), "b")
        apart = _parities_apart(F.col("a_sketch"), F.col("b_sketch"))
        likely = keep(narrow.where(apart <= rule.difference(F.col("a_n"), F.col("b_n"))).select("a", "b").distinct(), f"likely-{name}")
        whole = likely.join(side(only(likely, "a"), "a", "hashes"), "a").join(side(only(likely, "b"), "b", "hashes"), "b")
        return keep(whole.select("a", "b", "a_hashes", "b_hashes").mapInArrow(similar, "a long, b long"), name)

    # What others were copied from shares more parts than any copy does, so it is in the most lists.
    lists_of = lists.groupBy("doc").agg(F.count(F.lit(1)).alias("lists"))
    head = lists.join(lists_of, "doc").groupBy("key").agg(F.max(F.struct("lists", "doc"))["doc"].alias("head"))
    heads = lists.join(head, "key").where("doc <> head").groupBy("doc", "head").count().groupBy("doc")
    first = compared(heads.agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b")).withColumnRenamed("doc", "a"), "first")
    found = components(first)

    placed = lists.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    counts = placed.groupBy("key", "component").count().groupBy("key")
    mixed = counts.agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("several")).where("several > 1")
    open_lists = keep(placed.join(mixed.drop("several"), "key").join(sets.select("doc", "sketch"), "doc").join(hopeful, "doc"), "open")
    # In each list, everything outside its main component against everything of other components.
    left, right = open_lists.where("component <> main").alias("x"), open_lists.alias("y")
    apart = F.abs(F.col("x.before") - F.col("y.before")) + F.abs((F.col("x.n") - F.col("x.before")) - (F.col("y.n") - F.col("y.before")))
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
    near &= (F.col("y.component") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc"))  # each pair once in a list
    allowed = rule.difference(F.col("x.n"), F.col("y.n"))
    near &= (apart <= allowed) & (_parities_apart(F.col("x.sketch"), F.col("y.sketch")) <= allowed)
    pairs = left.join(right, near).groupBy(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
    together = pairs.agg(F.count(F.lit(1)).alias("lists"), F.min(F.greatest("x.fewest", "y.fewest")).alias("fewest"))
    second = compared(together.where("lists >= fewest").select("a", "b"), "second")

    links = first.union(second).union(copies.select(F.col("doc").alias("a"), F.col("head").alias("b")))
    groups = components(links).withColumnRenamed("node", "doc")
    out = members.join(groups, "doc", "left")
    return out.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def one_of_each(docs: DataFrame, rule: Similarity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; columns stay as they were.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    found = similar_documents(docs, rule, id_col, text_col)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col)).distinct()
    kept = docs.join(gone, id_col, "left_anti").select(docs.columns)
    repeated = found.groupBy(id_col).count().where("count > 1").where(F.col(id_col).isNotNull()).select(id_col)
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(again.select(docs.columns))
