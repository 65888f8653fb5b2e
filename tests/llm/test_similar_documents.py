import re
import time

import numpy as np
import pytest

from crmlens.llm.shingles import shingle_set
from crmlens.llm.similar_documents import Similarity, components, fewest_shared, one_of_each, part_keys, similar_documents
from crmlens.session import shuffles_removed


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(rows, rule):
    """Every pair compared, links followed from each document."""
    sets = [(i, plain_set(t, rule.words)) for i, t in rows]
    reach = {i: i for i, _ in rows}
    changed = True
    linked = [
        (i, j) for k, (i, a) in enumerate(sets) for j, b in sets[:k]
        if a and b and rule.of * len(a & b) >= rule.share * len(a | b)
    ]
    while changed:
        changed = False
        for i, j in linked:
            low = min(reach[i], reach[j])
            changed |= reach[i] != low or reach[j] != low
            reach[i] = reach[j] = low
    return {(i, len(s), reach[i]) for i, s in sets}


def documents(seed):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    shared = " ".join(rng.choice(vocabulary, 50))
    rows = []
    for _ in range(70):
        words = list(rng.choice(vocabulary, int(rng.integers(3, 160))))
        for _ in range(int(rng.integers(1, 7))):
            copy = list(words)
            for _ in range(int(rng.integers(0, 5))):
                copy[int(rng.integers(0, len(copy)))] = str(rng.choice(vocabulary))
            rows.append(" ".join(copy) + (f" {shared}" if rng.random() < 0.3 else ""))
    order = rng.permutation(len(rows))
    return [(int(i) * 3, rows[k]) for k, i in enumerate(order)]


@pytest.mark.parametrize("rule", [Similarity(4, 85), Similarity()])
def test_components_equal_comparing_all_pairs(spark, rule):
    rows = documents(rule.words) + [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "One two"), (10_004, "one\ttwo"), (10_005, "x y " * 30_000)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, n string").repartition(3)
    got = similar_documents(docs, rule).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == by_hand(rows, rule)


def test_one_of_each_keeps_one(spark):
    text = "a b c d e f g h i j"
    rows = [(2, text, 1), (1, text, 2), (1, text, 2), (None, text, 3), (None, None, 4), (5, "", 5), (6, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, head int")
    kept = one_of_each(docs, Similarity())
    assert kept.columns == docs.columns and sorted(r.head for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert one_of_each(docs.limit(0), Similarity()).count() == 0


def test_shingle_sets():
    for text in ["", " ", "a", "A b", "a b c d e", "é É x  y\tz é É x y", "a a a a a a a"]:
        assert shingle_set(text, 4).size == len(plain_set(text, 4))
    assert np.array_equal(shingle_set("A b C d", 4), shingle_set(" a\nB c D ", 4))


@pytest.mark.parametrize("smallest", [0, 399, 200])
def test_components_of_a_chain_take_few_rounds(spark, monkeypatch, smallest):
    """Links of a chain of 400 in random order of ids, the smallest id anywhere."""
    ids = np.random.default_rng(smallest).permutation(np.arange(1, 400)).tolist()
    ids.insert(smallest, 0)
    chain = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    kept, checkpoint = [], type(chain).checkpoint
    monkeypatch.setattr(type(chain), "checkpoint", lambda self, *a: kept.append(1) or checkpoint(self, *a))
    assert {r.component for r in components(chain).collect()} == {0}
    assert len(kept) < 20


def test_similar_sets_share_as_many_keys_as_foretold():
    rng, most = np.random.default_rng(11), 0
    for rule in (Similarity(4, 85), Similarity()):
        borders = rule.borders(1 << 40)
        for size in [*range(1, 60), *rng.integers(60, 4000, 60).tolist()]:
            hashes = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = int(rng.integers(0, size * (rule.of - rule.share) // rule.of + 1))
            added = max(0, (rule.of * (size - gone)) // rule.share - size)
            other = np.unique(np.concatenate([rng.permutation(hashes)[gone:], rng.integers(0, 2**64, added, np.uint64)]))
            both = np.intersect1d(hashes, other).size
            assert rule.of * both >= rule.share * (size + other.size - both)
            if gone or added:
                shared = np.intersect1d(part_keys(hashes, rule, borders)[0], part_keys(other, rule, borders)[0]).size
                fewest = max(fewest_shared(s, rule, borders) for s in (hashes, other))
                assert shared >= fewest
                most = max(most, fewest)
    assert most > 20


def test_shuffled_files_leave_the_disk_with_their_query(spark, scratch):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, folder = spark.conf.get(setting), f"{scratch}/kept"
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = disk.getAllFiles().size()
    with shuffles_removed(spark):
        spark.range(5000).repartition(7, "id").write.parquet(folder)
    ends = time.monotonic() + 20
    while disk.getAllFiles().size() > held and time.monotonic() < ends:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= held and spark.read.parquet(folder).count() == 5000
    assert spark.conf.get(setting) == before
