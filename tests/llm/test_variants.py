"""Spelling variants against a comparison of all words. All texts are made up for the test."""

import random
import re
from collections import Counter

from casewise.llm import variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(texts, min_letters=6, min_count=5, times=5):
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    counts = Counter(lower(w) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def found(docs, **options):
    rows = [tuple(r) for r in variants.spelling_variants(docs, **options).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def misspelled(word, rng, letters="abcdeéèß"):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                       word[:at] + rng.choice(letters) + word[at + 1:]])


def test_variants_match_a_comparison_of_all_words(documents):
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        word = "".join(rng.choices("abcdeéèß", k=rng.randint(6, 11)))
        for times in (400, 60, 8, 5):
            texts.append(" ".join([word.upper() if word.isascii() else word] * times))
            word = misspelled(word, rng)
    rng.shuffle(texts)
    expected = slow_variants(texts)
    assert found(documents(*texts)) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_signatures_meet_for_every_edit():
    rng = random.Random(5)
    order = {letter: place for place, letter in enumerate("eabcdéèß")}
    for _ in range(2_000):
        a = "".join(rng.choices("abcdeéèß", k=rng.randint(2, 12)))
        b = misspelled(a, rng)
        if a != b:
            short, long = sorted((a, b), key=len)
            sides = (0, 0) if len(a) == len(b) else (1, 2)
            shared = [{s for side, s in variants.signatures(w, order) if side == wanted} for w, wanted in zip((short, long), sides)]
            assert shared[0] & shared[1]


def test_odd_texts(documents):
    texts = [None, "", "thinking " * 30, "thinkin " * 5, "Thinking日thinking", "x" * 70_000, "THINKING×÷ÀÖ", "thinkïng " * 6, "12345678 " * 9]
    assert found(documents(*texts)) == slow_variants(texts)
    assert found(documents(*texts), min_letters=1, min_count=1, times_as_common=2) == slow_variants(texts, 1, 1, 2)
    assert found(documents()) == set()


def test_counts_told_in_parts(documents, monkeypatch):
    monkeypatch.setattr(variants, "COUNTED_WORDS", 3)
    texts = ["abcdef abcdeg abcdeh abcdei"] * 12 + ["abcdef " * 90]
    assert found(documents(*texts)) == slow_variants(texts)
