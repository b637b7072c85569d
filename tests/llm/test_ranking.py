"""Ranked search against a scoring of every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from casewise.llm import ranking


def slow_terms(text):
    found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def slow_ranks(texts, queries, k):
    """``texts`` and ``queries`` are (id, text) pairs."""
    counts = [(i, Counter(slow_terms(text))) for i, text in texts]
    documents, tokens = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    ranks = {}
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * documents // max(1, tokens)
            scores.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                                * (10**9 * c[term] // (1000 * c[term] + 8 * m)) for term in slow_terms(text) if c[term]), i))
        ranks[item] = [(i, -score) for score, i in sorted(scores, key=lambda s: (s[0], math.inf if s[1] is None else s[1]))
                       if score][:k]
    return ranks


def ranks(found):
    kept = {}
    for row in sorted(found.collect(), key=lambda row: row["rank"]):
        kept.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row["rank"] == len(kept[row.item_id])
    return kept


@pytest.fixture
def queries(spark):
    return lambda *rows: spark.createDataFrame([(*row, "x") for row in rows], "item_id long, text string, doc_id string")


def made_up_texts(number, seed):
    """A few words are in most texts, most words in few."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2_000)]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, common, k=rng.choice([1, 5, 40, 200]))) for _ in range(number)]


@pytest.mark.parametrize("segment, range_", [(4_000_000, 1024), (20_000, 16)])
def test_ranks_match_a_full_scan(documents, queries, monkeypatch, segment, range_):
    monkeypatch.setattr(ranking, "SEGMENT_CHARACTERS", segment)
    monkeypatch.setattr(ranking, "RANGE_DOCUMENTS", range_)
    texts = made_up_texts(900, seed=1)
    texts += texts[:40]
    wanted = list(enumerate(made_up_texts(25, seed=2)))
    assert ranks(ranking.rank_documents(documents(*texts), queries(*wanted), k=7)) == slow_ranks(list(enumerate(texts)), wanted, 7)


def test_long_lists_are_searched_by_range():
    texts = made_up_texts(3_000, seed=3)
    wanted = Counter("w0 w1 w2 w2 w3 w900 w1200".split())
    vocabulary = {term.encode(): number for number, term in enumerate(sorted(wanted))}
    postings = ranking.Postings(texts, vocabulary)
    assert [postings.size[vocabulary[t]] for t in (b"w0", b"w900")] == [sum(t in x.split() for x in texts) for t in ("w0", "w900")]
    postings.rate(3_000, int(postings.lengths.sum()))
    best = ranking.Best(5)
    weights = [wanted[t.decode()] * ranking.weight(3_000, int(postings.size[n])) for t, n in vocabulary.items()]
    ranking.search(postings, np.arange(3_000), np.arange(len(vocabulary)), np.array(weights), best)
    expected = slow_ranks(list(enumerate(texts)), [(0, "w0 w1 w2 w2 w3 w900 w1200")], 5)[0]
    assert list(zip(best.ids.tolist(), best.scores.tolist())) == expected


def test_several_blocks_of_queries(documents, queries, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_CHARACTERS", 50)
    texts = ["alpha beta", "beta gamma", "gamma delta alpha", "epsilon"]
    wanted = [(i, f"{a} {b}") for i, (a, b) in enumerate([("alpha", "beta"), ("gamma", "gamma"), ("epsilon", "none")] * 5)]
    assert ranks(ranking.rank_documents(documents(*texts), queries(*wanted))) == slow_ranks(list(enumerate(texts)), wanted, 10)


def test_odd_rows(documents, queries):
    rows = [(4, "Ünïts of 3.5 KG"), (4, "Ünïts of 3.5 KG"), (None, "ünïts of 3"), (7, None), (8, ""), (9, "-- ..."), (1, "kg " * 50_000)]
    docs = documents(*((i, text, None, None) for i, text in rows))
    wanted = [(1, "3 kg"), (2, None), (3, "..."), (None, "ünïts"), (5, "Ünïts of"), (5, "Ünïts of")]
    assert ranks(ranking.rank_documents(docs, queries(*wanted))) == {i: r for i, r in slow_ranks(rows, wanted, 10).items() if r}
    assert ranks(ranking.rank_documents(documents(), queries(*wanted))) == {}
    assert ranks(ranking.rank_documents(docs, queries())) == {}
