"""Token pieces against the tokenizers library, and the rules of packing."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewise.llm import packing


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/word_bpe_49k.json"


TEXTS = [None, "", " ", "Hello, world.", "It's we'LL 12.5,x é.", "<|endoftext|> a <|ENDoftext|>", "ÉÁ Σας ΑΣ x\x85y\x1cz",
         "a\x00b .,. a., İx", "word " * 900, "z" * 5000, "same text", "same text"]


def test_pieces_hold_the_tokenizers_ids(documents, path):
    library = Tokenizer.from_file(path)
    found = packing.token_pieces(documents(*TEXTS), path, 100, 1).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in found if r.doc_id == i]
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == list(range(0, len(ids), 100))
        assert {r.doc_tokens for r in own} == {len(ids)} and all(r.length == len(r.ids) // 4 <= 100 for r in own)


def test_latin_words_need_the_model_only(path, monkeypatch):
    library = Tokenizer.from_file(path)
    tokenizer, passed = packing.WordTokenizer(library), []
    plain = tokenizer.plain
    monkeypatch.setattr(tokenizer, "plain", lambda texts: passed.extend(texts) or plain(texts))
    text = "Straße école, internationalisation. ŵord ÿ ɏ 7th日"
    (ids,) = tokenizer.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert set(passed) == {",", ".", "7th日"}


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    free, expected = [], []
    for size in sorted(lengths, reverse=True):
        at = next((i for i, f in enumerate(free) if f >= size), len(free))
        free += [64] * (at == len(free))
        expected.append((at, 64 - free[at]))
        free[at] -= size
    bins, offsets = packing.first_fit_decreasing(lengths, 64)
    order = np.argsort(-lengths, kind="stable")
    assert list(zip(bins[order].tolist(), offsets[order].tolist())) == expected


def test_sequences_are_gapless_and_whole(spark):
    rng = np.random.default_rng(4)
    rows = [(i // 2, i % 2, int(n), "kept") for i, n in enumerate(rng.integers(1, 129, 3000))] + [(None, 0, 5, "no id")] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, note string")
    found = packing.pack(pieces, 128, group_rows=500).toPandas()
    assert sorted(map(tuple, found[["start", "length", "note"]].to_numpy().tolist())) == sorted(r[1:] for r in rows)
    fill = []
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 128
        fill.append(own["length"].sum())
    assert len(set(found["sequence_id"] // 2**32)) > 3 and np.mean(fill) > 0.97 * 128


def test_empty_table(documents, path):
    assert packing.pack(packing.token_pieces(documents(), path, 100, 1), 100).collect() == []
