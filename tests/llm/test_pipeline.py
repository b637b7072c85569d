"""The stages in order on made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tokenizers):
    line = "This notice is printed on every site"
    own = ["river", "stone", "cloud", "field", "metal", "glass", "paper", "light", "sound", "water", "north", "south"]
    rows = [(i, f"{line}\n" + " ".join(f"{w}{n}" for n in range(60)), "en", f"site{i}") for i, w in enumerate(own)]
    rows += [(50, rows[3][1], "en", "site3"), (51, None, "en", "site1"), (52, "12 34", None, "site1"),
             (53, "write to ann@example.org about the garden and the house", "en", "site1")]
    docs, kept = documents(*rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["languages"]) == {*range(12), 50, 53}
    assert [i for i, t in kept["boilerplate"].items() if line in t] == [0]
    assert set(kept["near_duplicates"]) == {*range(12), 53}
    assert kept["personal_data"][53] == "write to [EMAIL] about the garden and the house"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(kept["personal_data"])


def test_language_stage_judges_each_row_by_its_own_text(spark, documents):
    rows = [(None, "a text without an id", None, "s"), (None, None, None, "s"), (7, "the first of two", None, "s"),
            (7, "12 34", None, "s"), (8, "...", None, "s")]
    for lang in (None, "en"):
        docs = documents(*[(i, text, lang, site) for i, text, _, site in rows])
        kept = corpus_pipeline.known_language(spark, docs, "").collect()
        assert sorted(r.text for r in kept) == ["a text without an id", "the first of two"]


def test_one_row_stays_of_repeated_ids_and_rows(spark, documents):
    text = "twelve plain words that stand for a page which was copied again and again"
    rows = [(7, text), (7, text), (None, text), (7, "another text under the same id that is not at all alike"), (None, None), (None, "")]
    kept = corpus_pipeline.without_near_duplicates(spark, documents(*[(i, t, None, None) for i, t in rows]), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (7, rows[3][1]), (7, text)]
