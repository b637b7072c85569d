"""Nearest vectors against a comparison with every vector."""

import numpy as np

from casewise.llm import neighbours


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")


def exact(vectors, query, k):
    others = [(-float((query[1] * v).sum()), i) for i, v in vectors if i != query[0]]
    return [i for _, i in sorted(others)[:k]]


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    values = np.r_[rng.normal(size=(1500, 24)), centres[rng.integers(0, 20, 1500)] + 0.1 * rng.normal(size=(1500, 24))]
    vectors = list(enumerate(values.astype(np.float32).astype(np.float64)))
    df = table(spark, vectors)
    found = neighbours.nearest(df.where("vec_id % 20 = 0"), df, k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, own in found.groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        scores = [(vectors[query][1] * vectors[i][1]).sum() for i in own["vec_id"]]
        assert np.allclose(own["score"], scores, rtol=1e-12)
        hits += len(set(own["vec_id"]) & set(exact(vectors, vectors[query], 10)))
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_copies_in_cut_buckets_tie_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    df = table(spark, [(i, [1.0, 2.0, 0.5]) for i in range(400)] + [(i, [-1.0, 0.1, 0.3]) for i in range(400, 420)])
    found = neighbours.nearest(df.where("vec_id IN (3, 300)"), df, k=5).toPandas()
    for query, expected in ((3, [0, 1, 2, 4, 5]), (300, [0, 1, 2, 3, 4])):
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == expected


def test_few_and_unusable_vectors(spark):
    odd = [(1, [1, 0]), (2, [0, 1]), (3, None), (4, [0, 0]), (5, [float("nan"), 1]), (6, [float("inf"), 1]),
           (7, [None, 1]), (8, []), (9, [-1, -1]), (10, [1, 2, 3])]
    df = table(spark, odd)
    found = neighbours.nearest(df, df, k=20).toPandas()
    ranks = {q: own.sort_values("rank")["vec_id"].tolist() for q, own in found.groupby("query_id")}
    assert ranks == {1: [2, 9], 2: [1, 9], 9: [1, 2]}
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []
