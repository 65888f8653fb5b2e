import itertools
import os
import weakref

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crmlens.llm import packing as packing_module
from crmlens.llm.packing import best_fit_decreasing, pack_documents, sequences_needed
from crmlens.llm.words import cached_encoder, drop_encoders

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(sizes, capacity):
    """The true minimum, by trying every split of a few pieces."""
    best = len(sizes)
    for groups in itertools.product(range(len(sizes)), repeat=len(sizes)):
        filled = np.bincount(groups, sizes)
        if filled.max() <= capacity:
            best = min(best, np.count_nonzero(filled))
    return best


def test_bound_never_exceeds_the_minimum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes = rng.integers(1, 13, 5)
        bound = sequences_needed(np.bincount(sizes, minlength=13))
        sequence, offset = best_fit_decreasing(sizes, 12)
        assert bound <= fewest(sizes, 12) <= sequence.max() + 1
        for s in set(sequence):
            own = sorted(zip(offset[sequence == s], sizes[sequence == s], strict=True))
            assert [o for o, _ in own] == [sum(x for _, x in own[:k]) for k in range(len(own))]


def packing(docs, capacity):
    rows = [r.asDict() for r in pack_documents(docs, PATH, capacity).collect()]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + b == c for (a, b), (c, _) in itertools.pairwise(places))
        assert sum(n for _, n in places) <= capacity
    return rows, len(by_sequence)


def test_packing_over_odd_rows(spark):
    texts = [(1, "the cat sat " * 9), (2, None), (3, ""), (None, "a"), (5, "b c"), (5, "b c"), (4, "one two three four five six seven")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, length int").repartition(4)
    rows, _ = packing(docs, 8)
    library = Tokenizer.from_file(PATH)
    assert len(rows) == len({(r["doc_id"], r["piece"]) for r in rows}) + 1
    for doc_id, text in texts:
        own = sorted((r["piece"], r["start"], r["length"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
        own = own[::2] if doc_id == 5 else own
        ids = b"".join(x[3] for x in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(x[2] == 8 for x in own[1:]) and [x[1] for x in own] == [sum(y[2] for y in own[:k]) for k in range(len(own))]
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_sequences_stay_near_the_bound(spark):
    rng = np.random.default_rng(5)
    docs = spark.createDataFrame([(i, "a " * int(n)) for i, n in enumerate(rng.integers(1, 200, 4000))], "doc_id long, text string")
    rows, used = packing(docs.repartition(16), 256)
    bound = sequences_needed(np.bincount([r["length"] for r in rows], minlength=257))
    assert used <= bound * 1.005 + 1


def test_certified_tasks_keep_their_fuller_sequences():
    """Three pieces of 98 and one of 40 need four sequences. The other pieces need three and get four, so all go on."""

    def given(sizes):
        placed = packing_module._pack([(k, 0, 0, n, b"") for k, n in enumerate(sizes)], 100, 0)
        return placed.column(7).to_pylist()

    certified = given([98, 98, 98, 40])
    assert certified[3] and not all(certified)
    assert all(given([22, 48, 40, 69, 29, 67, 24]))


def test_large_pieces_are_handed_on_few_at_a_time(monkeypatch):
    monkeypatch.setattr(packing_module, "TaskContext", type("Task", (), {"get": lambda: type("Task", (), {"partitionId": lambda _: 3})()}))
    pieces = [(k, 0, 0, 2048 - k % 7, bytes([k % 251]) * 8192) for k in range(3500)]
    batches = list(packing_module._packed(iter(pieces), 2048, 0))
    assert max(b.nbytes for b in batches) < 5_000_000
    rows = [r for b in batches for r in b.to_pylist()]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids"]) for r in rows) == pieces


def test_a_packing_task_keeps_few_words(monkeypatch):
    monkeypatch.setattr(packing_module, "_WORDS", 50)
    texts = [" ".join(f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{n}" for k in range(100)) for n in "xyz"]
    batch = pa.record_batch([pa.array([1, 2, 3]), pa.array(texts)], ["doc_id", "text"])
    library = Tokenizer.from_file(PATH)
    for piece, text in zip(packing_module._cut(iter([batch]), PATH, 0, 2048), texts, strict=True):
        assert np.frombuffer(piece[4], "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
    encoder = cached_encoder(PATH, 50)
    assert 0 < len(encoder._led) <= 50 and len(encoder._first) <= 50


def test_dropped_encoders_leave_memory_at_once():
    kept = weakref.ref(cached_encoder(PATH))
    drop_encoders()
    assert kept() is None
