import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crmlens.llm.token_codec import decode_ids, encode_ids
from crmlens.llm.token_shards import read_token_shards, write_token_shards

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 2, 95, 97, 1000, 30_000, 450_001])
def test_ids_come_back(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, 49_408, size), rng.zipf(1.3, size) % 49_408, np.tile(np.arange(700), size // 700 + 1)[:size], np.full(size, 49_407)):
        assert np.array_equal(decode_ids(encode_ids(ids, 49_408)), ids)


def test_repetition_is_coded_well_and_damage_is_found():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 2000), 100)
    block = encode_ids(ids, 49_408)
    assert len(block) < 0.2 * 2 * ids.size
    damaged = bytearray(block)
    damaged[-len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(damaged))
    with pytest.raises(ValueError):
        decode_ids(block[:-2])


def test_guesses_that_agree_are_trusted_more():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 2000), 100)
    assert len(encode_ids(ids, 49_408)) < 0.068 * 2 * ids.size


def test_shards_over_odd_rows(spark, scratch):
    texts = [(5, "The cat sat."), (3, None), (4, ""), (None, "a"), (5, "The cat sat."), (1, "word " * 40_000), (2, "é\n\n ü")]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, ids string")
    write_token_shards(docs.repartition(3), f"{scratch}/shards", PATH, 1, 49_408, block_ids=1000)
    got = read_token_shards(spark, f"{scratch}/shards").collect()
    library, start = Tokenizer.from_file(PATH), 0
    want = []
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted((r.start, r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in got) == [(s, i, n, c) for i, s, n, c in want]
    write_token_shards(docs.limit(0), f"{scratch}/none", PATH, 1, 49_408)
    assert read_token_shards(spark, f"{scratch}/none").count() == 0
