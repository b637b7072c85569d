"""SimHash groups against a comparison of all pairs. All texts are made up for the test."""

import random

import numpy as np
import xxhash

from casewise.llm import simhash


def slow_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), seed=42)
              for i in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """``prints``: (id, fingerprint) pairs."""
    top = {i: i for i, _ in prints}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, p in prints:
        for b, q in prints:
            if (p ^ q).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: find(i) for i in top}


def test_fingerprints_of_odd_texts():
    for text in [None, "", " \n", "one", "one Two", "a b c", "a  b\tc\nd", "É é e x y", "x " * 5000, "w" * 70000]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(80, 400))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "same words", "same words", "Same WORDS"]
    rng.shuffle(texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(*texts)).collect()}
    prints = [(i, slow_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == dict(prints)
    assert {i: r.component_id for i, r in found.items()} == slow_components(prints, 3)
    assert len(set(slow_components(prints, 3).values())) < len(set(p for _, p in prints))


def test_large_shards_are_cut_and_still_linked_in_full(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = {base}
    while len(prints) < 400:
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = list(enumerate(sorted(prints) + [rng.getrandbits(64) for _ in range(50)]))
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints], "rep long, fingerprint long")
    found = dict(simhash.components(simhash.links(rows, 3, shard_rows=40)).collect())
    assert {i: found.get(i, i) for i, _ in prints} == slow_components(prints, 3)


def test_empty_table_repeated_and_missing_ids(spark, documents):
    assert simhash.near_duplicates(documents()).collect() == []
    found = simhash.near_duplicates(documents((4, "a b c", None, None), (4, "a b c", None, None),
                                              (None, "a b c", None, None), (None, "other text here", None, None)))
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found.collect()) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
