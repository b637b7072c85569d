"""Signature sets against a plain restatement. All texts are made up for the test."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewise.llm import spots

TEXTS = ["The quick brown fox jumps over the lazy dog and the cat sleeps in a warm red box", None, "",
         "the of and", "only content words here", "café der Hund läuft schnell nach Hause", "###", "a " * 200 + "end",
         "long words follow " * 30, "same text of two", "same text of two", " ".join(f"entry{i}" for i in range(60)),
         "alpha beta gamma delta epsilon zeta eta theta", "alpha beta gamma delta epsilon zeta eta theta iota the kappa",
         " ".join(f"the item{i} of and" for i in range(150)), "日本 語 " * 7]


def slow_words(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).split()


def slow_common(texts):
    counts = Counter(word for text in texts for word in slow_words(text))
    return {word for word, n in counts.items() if n >= spots.COMMON_SHARE * counts.total()}


def slow_signatures(text, common):
    words = slow_words(text)
    common = set() if set(words) <= common else common
    content = [w for w in words if w not in common]
    stretches, found, seen = [[]], set(), 0
    for word in words:
        stretches.append([]) if word in common else stretches[-1].append(word)
    for stretch in filter(None, stretches):
        found.add(tuple(content[seen:seen + spots.CHAIN]))
        if len(stretch) > spots.STRETCH:
            found |= {("further", *stretch[i:i + 3]) for i in range(1, len(stretch))}
        seen += len(stretch)
    return found


def test_signatures_and_edits(documents, monkeypatch):
    monkeypatch.setattr(spots, "COMMON_SHARE", 0.02)
    common = slow_common(TEXTS)
    assert {"the", "of", "a"} <= common and "entry1" not in common
    assert set(spots.common_words(documents(*TEXTS))) == common
    found = {r.doc_id: r for r in spots.edited_likeness(documents(*TEXTS), buckets=4).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, other = text or "", TEXTS[i - 1] or ""  # descending ids; the first follows the last
        third = len(own) // 3
        edited = own[:len(own) - third] + other[:third]
        row = found[i]
        assert (row.text, row.edited) == (own, edited)
        sets = [slow_signatures(t, common) for t in (own, edited, other)]
        assert [len(row.signatures), len(row.edited_signatures)] == [len(c) for c in sets[:2]]
        for value, there in ((row.near_edited, sets[1]), (row.near_next, sets[2])):
            both = sets[0] | there
            assert value == pytest.approx(len(sets[0] & there) / len(both) if both else 1.0)
    assert found[9].signatures == found[10].signatures and found[10].near_next == 1
    assert found[11].near_edited < 0.8  # A list without common words shows that its last third changed.


def test_documents_without_ids_follow_each_other(documents):
    rows = spots.edited_likeness(documents(*[(None, text, None, None) for text in ("one two three", "four five six")]), buckets=3)
    assert sorted(r.edited for r in rows.collect()) == ["four fiveone ", "one two tfour"]


def test_pruned_likeness_is_exact_above_its_bound(spark):
    sets = [list(range(a, a + n)) for a, n in ((0, 1), (0, 3), (1, 30), (0, 40), (5, 45), (0, 400), (0, 0))]
    pairs = spark.createDataFrame([(a, b) for a in sets for b in sets], "a array<int>, b array<int>")
    for row in pairs.select(spots.likeness("a", "b").alias("exact"), spots.likeness("a", "b", least=0.5).alias("pruned")).collect():
        assert row.pruned == row.exact or row.pruned == 0 and row.exact < 0.5


def test_no_python_in_the_plan(documents):
    plan = spots.edited_likeness(documents(*TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_one_document_and_none(documents):
    (only,) = spots.edited_likeness(documents("alone with the words")).collect()
    assert only.near_next == 1.0
    assert spots.edited_likeness(documents()).collect() == []
    df = spots.with_signatures(documents("x").select(F.lit("a b").alias("text")), "text", "s", ["a"])
    assert df.columns == ["text", "s"]
