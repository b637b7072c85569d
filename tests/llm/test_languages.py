"""Language mixtures: held-out accuracy on the given documents, and made-up odd texts."""

from itertools import chain, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import languages

SAMPLES = {"en": "the weather in the north was cold and the river froze over that night",
           "de": "das Wetter im Norden war kalt und der Fluss fror in dieser Nacht zu",
           "fr": "le temps dans le nord était froid et la rivière a gelé cette nuit",
           "es": "el tiempo en el norte era frío y el río se congeló aquella noche"}


def test_odd_texts_and_mixtures(documents):
    rows = [(i, " ".join([t] * 3), lang, None) for i, (lang, t) in enumerate(SAMPLES.items())]
    model = languages.learn(documents(*rows, (9, None, "en", None), (10, "no label", None, None)))
    assert model.names == sorted(SAMPLES)
    mixed = SAMPLES["en"] * 5 + " " + SAMPLES["de"] * 5
    found = {r.doc_id: {x.lang: x.share for x in r.languages} for r in languages.identify(
        documents(None, "", "123 !?", SAMPLES["fr"], mixed, SAMPLES["es"] * 3000, "日本語"), model).collect()}
    assert found[0] == found[1] == found[2] == {}
    assert found[3] == {"fr": 1.0} and found[5] == {"es": 1.0}
    assert set(found[4]) == {"de", "en"} and abs(found[4]["en"] - 0.5) < 0.1
    assert abs(sum(found[6].values()) - 1) < 1e-6


def test_nothing_to_learn_from(documents):
    model = languages.learn(documents())
    assert languages.identify(documents("some words", None), model).where(F.size("languages") > 0).count() == 0


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = languages.learn(docs.where("doc_id % 4 != 0"))
    held = docs.where("doc_id % 4 = 0 AND lang IS NOT NULL").select("doc_id", "lang")
    found = languages.identify(docs, model).select("doc_id", F.try_element_at("languages", F.lit(1))["lang"].alias("best"))
    right = held.join(found, "doc_id").agg(F.avg((F.col("lang") == F.col("best")).cast("int"))).first()[0]
    assert right > 0.95


def test_small_shares_are_judged_by_the_penalty_alone(documents):
    """Mixtures against a search of all sets of languages, with plain expectation-maximisation."""
    model = languages.learn(documents(*[(i, " ".join([t] * 300), lang, None) for i, (lang, t) in enumerate(SAMPLES.items())]))

    def slow(text):
        bins, _ = languages.trigrams([text])
        best = None
        for chosen in chain.from_iterable(combinations(range(4), n) for n in range(1, 5)):
            share, chance = np.full(len(chosen), 1 / len(chosen)), model.chance[bins][:, chosen].astype(float)
            for _ in range(300):
                part = chance * share
                share = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
            value = np.log(chance @ share).sum() - languages.PENALTY * np.log(len(bins) + 1) * len(chosen)
            best = max(best or (value, ()), (value, tuple(zip((model.names[c] for c in chosen), share))))
        return dict(best[1])

    texts = [f"{SAMPLES['en']} " * 150 + f"{SAMPLES['de']} " * 4, f"{SAMPLES['fr']} " * 5 + f"{SAMPLES['es']} " * 3, SAMPLES["de"], "night"]
    for text, found in zip(texts, languages.shares(texts, model)):
        expected = slow(text)
        assert {model.names[i]: s for i, s in enumerate(found) if s} == pytest.approx(expected, abs=0.03)
    assert 0 < slow(texts[0])["de"] < 0.03
