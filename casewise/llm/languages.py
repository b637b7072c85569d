"""The languages of each document, as a mixture fitted by expectation-maximisation.

Training counts letter trigrams per language. A document's trigrams are taken as drawn
from a mixture of the languages; expectation-maximisation estimates the proportions, for
all documents of a batch at once. The set of languages is then chosen by penalised
likelihood: the smallest proportion is given up as long as the others explain the text
about as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewise.llm.common import by_size

BINS = 1 << 18
SMOOTHING = 0.5
BATCH_CHARS = 1_000_000
#: Log-likelihood that one more language must bring, in units of the log of the trigrams.
#: Neighbouring trigrams share letters, hence more than the half of independent draws.
PENALTY = 2.0
STEPS = 30
SETTLED = 2e-3


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every trigram around a letter, and the number of its text."""
    lower = ["  " + (t or "").lower() for t in texts] + ["  "]
    code = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lower)), [len(t) for t in lower])
    letter = letters()[code]
    code = np.where(letter, code, 0).astype(np.uint64)
    mixed = (code[:-2] * 0x9E3779B1 + code[1:-1]) * 0x85EBCA77 + code[2:]
    bins = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)
    here = letter[1:-1]
    return bins[here].astype(np.int64), owner[1:-1][here]


@dataclass
class LanguageModel:
    names: list[str]
    #: Probability of each trigram bin (row) in each language (column).
    chance: np.ndarray


def learn(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows with a ``text`` and a ``lang``.

    Each task sums up its rows; at most ``BINS`` counts per language reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in by_size(batch, BATCH_CHARS):
                texts, names = part["text"].to_pylist(), part["lang"].to_pylist()
                for name in set(names):
                    total = counts.setdefault(name, np.zeros(BINS, np.int64))
                    own = [t for t, n in zip(texts, names) if n == name]
                    total += np.bincount(trigrams(own)[0], minlength=BINS)
        for name, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                ["lang", "bin", "count"])

    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = (rows.mapInArrow(run, "lang string, bin long, count long")
             .groupBy("lang", "bin").agg(F.sum("count").alias("count")).toPandas())
    names = sorted(found["lang"].unique())
    counts = np.full((BINS, len(names)), SMOOTHING)
    column = pd.Categorical(found["lang"], categories=names).codes
    counts[found["bin"].to_numpy(np.int64), column] += found["count"].to_numpy(np.float64)
    return LanguageModel(names, (counts / counts.sum(axis=0)).astype(np.float32) if names else counts)


@dataclass
class Grams:
    """Distinct trigrams of several texts: how likely each language makes them, and how often they occur."""

    chance: np.ndarray
    times: np.ndarray
    owner: np.ndarray
    texts: int

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values * self.times, minlength=self.texts)

    def of(self, texts: np.ndarray) -> Grams:
        """The trigrams of some of the texts, which are numbered anew."""
        number = np.full(self.texts, -1)
        number[texts] = np.arange(len(texts))
        keep = number[self.owner] >= 0
        return Grams(self.chance[keep], self.times[keep], number[self.owner[keep]], len(texts))

    def log_likelihood(self, share: np.ndarray) -> np.ndarray:
        return self.sums(np.log(np.maximum(np.einsum("ij,ij->i", self.chance, share[self.owner]), 1e-30)))


def fitted(grams: Grams, share: np.ndarray) -> np.ndarray:
    """The most likely proportions of each text, starting from ``share``; zeros stay zero."""
    share, moving = share.copy(), np.arange(grams.texts)
    for _ in range(STEPS):
        part = grams.chance * share[moving][grams.owner]
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
        new = np.stack([grams.sums(c) for c in part.T], axis=1)
        new /= new.sum(axis=1, keepdims=True)
        still = (np.abs(new - share[moving]).max(axis=1) > SETTLED) & (new.max(axis=1) < 1)
        share[moving] = new
        if not still.any():
            break
        if not still.all():
            moving, grams = moving[still], grams.of(np.flatnonzero(still))
    return share


def shares(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Each text's proportion of each language; all zero without letters."""
    bins, text = trigrams(texts)
    result = np.zeros((len(texts), len(model.names)))
    if not len(bins) or not model.names:
        return result
    key, times = np.unique(text * BINS + bins, return_counts=True)
    rows, owner = np.unique(key // BINS, return_inverse=True)
    chance = model.chance[key % BINS]
    grams = Grams(chance / chance.max(axis=1, keepdims=True), times.astype(np.float32), owner, len(rows))
    share = fitted(grams, np.full((len(rows), len(model.names)), 1 / len(model.names), np.float32))
    penalty = PENALTY * np.log(grams.sums(np.ones(len(key))) + 1)
    active = np.flatnonzero((share > 0).sum(axis=1) > 1)
    likely = grams.log_likelihood(share)
    while len(active):
        # Give up the smallest proportion of each text that still has several.
        own, fewer = grams.of(active), share[active]
        fewer[np.arange(len(active)), np.where(fewer > 0, fewer, 2).argmin(axis=1)] = 0
        fewer = fitted(own, fewer / fewer.sum(axis=1, keepdims=True))
        value = own.log_likelihood(fewer)
        better = likely[active] - value < penalty[active]
        active = active[better]
        share[active], likely[active] = fewer[better], value[better]
        active = active[(share[active] > 0).sum(axis=1) > 1]
    result[rows] = share
    return result


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: the columns ``keep``, ``languages`` and ``has_letters``.

    ``languages`` is an array of (lang, share), largest share first. It is empty for a text that
    is null or has no letter, and for all texts if the model knows no language. Only ``text`` is
    looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        for batch in batches:
            for part in by_size(batch, BATCH_CHARS):
                found = [[{"lang": names[i], "share": float(share[i])}
                          for i in np.argsort(-share, kind="stable") if share[i] > 0]
                         for share in shares(part["text"].to_pylist(), shared.value)]
                lettered = [any(map(str.isalpha, t or "")) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part[name] for name in keep), pa.array(found, kind), pa.array(lettered, pa.bool_())],
                    [*keep, "languages", "has_letters"])

    rows = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    added = StructType.fromDDL("languages array<struct<lang string, share double>>, has_letters boolean")
    return rows.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        run, StructType(rows.select(*keep).schema.fields + added.fields))
