import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmlens.llm.token_counts import PrefixCounter, token_budgets
from crmlens.llm.words import CachedEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(PATH)
ENCODERS = [(CachedEncoder(p), Tokenizer.from_file(p)) for p in (PATH, WORDS)]
FRAGMENTS = ["the", " tion", "'re", "'", " ", "  ", "\n", "\t", "ééa", "12", "!!", "<|endoftext|>", "aaaa", "漢字", "😀", "\x1c", "\xa0", "Σ"]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=8).map("".join)


def length(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_every_prefix_count_equals_encoding_the_prefix(text):
    assert COUNTER.counts(text).tolist() == [length(text[: k + 1]) for k in range(len(text))]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_cached_ids_equal_the_library(text):
    for encoder, library in ENCODERS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | TEXTS, max_size=5))
def test_ids_of_many_texts_equal_the_library(texts):
    for encoder, library in ENCODERS:
        want = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts, pa.string()))] == want


def test_a_word_is_merged_once_in_all_its_forms(monkeypatch):
    encoder, merged = CachedEncoder(WORDS), []
    merge = encoder._merge
    monkeypatch.setattr("crmlens.llm.words.GROUP_BYTES", 24)
    monkeypatch.setattr(encoder, "_merge", lambda word, lead: merged.append(word) or merge(word, lead))
    texts = ["Harbour harbour, HARBOUR.\nharbour!", None, "", "harbour\n\n harbour;\tHarbour"]
    assert list(encoder.encode_all(pa.array(texts))) == [CachedEncoder(WORDS).encode(text) for text in texts]
    assert merged == ["harbour"]


def test_budgets_over_odd_rows(spark):
    rows = [(1, "the cat sat on the mat"), (2, None), (3, ""), (None, "a"), (1, "the cat sat on the mat"), (4, "x " * 30_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_tokens int")
    got = [tuple(r) for r in token_budgets(docs, PATH, 3).collect()]
    want = []
    for i, text in rows:
        text = text or ""
        fits = max((k for k in range(min(len(text), 60) + 1) if length(text[:k]) <= 3), default=0)
        want.append((i, len(text.encode()), length(text), length(text) > 3, fits))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_budgets(docs.limit(0), PATH, 3).count() == 0
