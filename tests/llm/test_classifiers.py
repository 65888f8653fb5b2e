"""Classifiers are taught and tested on sentences made up here from small word lists."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from crmlens.llm import language, toxicity
from crmlens.llm.language import fit_language_model, ngram_buckets, predict_languages
from crmlens.llm.toxicity import _marginals, chain_odds, fit_toxicity_model, pair_shares, score_toxicity, without_toxic

ENGLISH = "the house is near the river and we walk there with our friends every morning before work".split()
GERMAN = "das haus steht nahe am fluss und wir gehen dort jeden morgen mit unseren freunden vor der arbeit".split()


def sentences(words, number, seed, size=25):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, size)) for _ in range(number)]


def test_languages(spark):
    model = fit_language_model(sentences(ENGLISH, 60, 1) + sentences(GERMAN, 60, 2), ["en"] * 60 + ["de"] * 60)
    rows = [(k, t) for k, t in enumerate(sentences(ENGLISH, 20, 3, 6) + sentences(GERMAN, 20, 4, 6))]
    odd = [(90, None), (91, ""), (92, "12 !?"), (None, "the house"), (93, "THE HOUSE. " * 20_000), (93, "THE HOUSE. " * 20_000)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, score double")
    got = predict_languages(docs, model).collect()
    assert len(got) == 46
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[k].lang_pred == ("en" if k < 20 else "de") for k in range(40))
    assert [(by_id[k].lang_pred, by_id[k].score) for k in (90, 91, 92)] == [("und", 0.0)] * 3
    assert by_id[None].lang_pred == by_id[93].lang_pred == "en"
    assert predict_languages(docs.limit(0), model).count() == 0
    assert predict_languages(docs, fit_language_model([], [])).where("lang_pred <> 'und'").count() == 0


def toxic_sentences(number, seed):
    rng, out = np.random.default_rng(seed), []
    for text in sentences(ENGLISH, number, seed):
        words = text.split()
        words.insert(int(rng.integers(0, len(words))), str(rng.choice(["dunderhead", "nincompoop"])))
        out.append(" ".join(words))
    return out


def test_toxicity(spark):
    model = fit_toxicity_model(sentences(ENGLISH, 300, 1, 130) + toxic_sentences(80, 2), [0] * 300 + [1] * 80)
    rows = list(enumerate(sentences(ENGLISH, 20, 3) + toxic_sentences(20, 4)))
    odd = [(90, None), (91, ""), (None, "the house"), (93, "the house " * 20_000 + "you nincompoop!"), (93, "x")]
    docs = spark.createDataFrame([(*r, 9) for r in rows + odd], "doc_id long, text string, spans int")
    got = score_toxicity(docs, model).collect()
    assert len(got) == 45
    for row in got:
        text = dict(rows).get(row.doc_id)
        if text is not None:
            assert (row.score >= 0.7) == (row.doc_id >= 20)
            assert {text[s.start : s.end] for s in row.spans} <= {"dunderhead", "nincompoop"}
            assert bool(row.spans) == (row.doc_id >= 20)
    assert {round(r.score, 6) for r in got if r.doc_id in (90, 91)} == {round(float(model.score(np.array([-30.0]))[0]), 6)}
    assert max(r.score for r in got if r.doc_id == 93) >= 0.7
    kept = without_toxic(docs, model, 0.7)
    assert kept.schema == docs.schema and kept.count() == 24
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert score_toxicity(docs, fit_toxicity_model([], [])).where("score <> 0.5").count() == 0


def test_marginals_equal_summing_over_all_taggings():
    rng = np.random.default_rng(1)
    emission, links = rng.normal(size=6), rng.normal(size=(2, 2))
    mass = np.zeros((6, 2))
    padded = np.append(emission, np.zeros(58))
    for tagging in range(2**8):  # two words of padding are enough to tell a wrong message from a right one
        tags = [(tagging >> k) & 1 for k in range(8)]
        total = np.exp(sum(padded[k] * t for k, t in enumerate(tags)) + sum(links[a, b] for a, b in zip(tags, tags[1:], strict=False)))
        for k in range(6):
            mass[k, tags[k]] += total
    assert np.allclose(_marginals(padded[None, :8], links)[0][0, :6], np.log(mass[:, 1] / mass[:, 0]))
    assert chain_odds(rng.normal(size=200), links).shape == (200,)


def test_copies_are_sampled_like_other_rows(spark, monkeypatch):
    text = F.when(F.col("id") % 3 == 0, "a copied text").otherwise(F.concat(F.lit("text "), F.col("id").cast("string")))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit(0).alias("toxic"))
    monkeypatch.setattr(language, "fit_language_model", lambda texts, labels: texts)
    monkeypatch.setattr(toxicity, "fit_toxicity_model", lambda texts, labels: texts)
    for texts in (language.learn_languages(docs, rows=600), toxicity.learn_toxicity(docs, rows=600)):
        assert 450 < len(texts) < 750 and 130 < texts.count("a copied text") < 270


def test_pair_shares_equal_summing_over_all_taggings():
    rng = np.random.default_rng(8)
    emission, links = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    joint = np.zeros((4, 2, 2))
    for tags in itertools.product((0, 1), repeat=5):
        weight = np.exp(emission[0] @ tags + sum(links[a, b] for a, b in itertools.pairwise(tags)))
        for at, (a, b) in enumerate(itertools.pairwise(tags)):
            joint[at, a, b] += weight
    assert np.allclose(pair_shares(emission, links)[0], joint / joint.sum((1, 2), keepdims=True))


def test_numbers_and_fractions_are_no_letters():
    assert [ngram_buckets(w) for w in ("12", "½", "3²", "①", "_")] == [[]] * 5
