"""Personal data spans. All names, addresses and numbers are made up for the test."""

import random
import re

import pytest

from casewise.llm import private


def slow_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_plain_spans_match_the_patterns():
    rng = random.Random(1)
    for alphabet in ("ab@@..-+ 0123456789(é", "0123456789 -+", "123.....", "a.@-"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert private.plain_spans(text) == slow_spans(text), text


@pytest.mark.parametrize("text, kind, value", [
    ("mail bob (at) example [dot] com now", "email", "bob (at) example [dot] com"),
    ("bob at mail dot example dot com.", "email", "bob at mail dot example dot com"),
    ("to аlice@exаmple.com!", "email", "аlice@exаmple.com"),
    ("plus four four two zero seven nine four six zero nine five eight", "phone", None),
    ("４７８５３８０５９２３９１１３９", "card", None),
    ("one nine two dot one six eight dot one dot two", "ip", None),
])
def test_disguises_are_mapped_back(text, kind, value):
    (found,) = private.disguised_spans(text, private.plain_spans(text))
    assert (found[0], text[found[1]:found[2]]) == (kind, value or text)
    assert private.redacted(text) == text.replace(value or text, f"[{kind.upper()}]")


@pytest.mark.parametrize("value, remainder", [
    ("\u0430lice@example.com", "lice@example.com"),
    ("al\u200bice@example.com", "ice@example.com"),
    ("bob@mail.example [dot] com", "bob@mail.example"),
    ("alice@exam\u200bple.com", None),
])
def test_disguises_with_a_plain_remainder_are_found_whole(value, remainder):
    text = f"write to {value}, please"
    plain = private.plain_spans(text)
    assert [text[a:b] for _, a, b in plain] == [remainder] * bool(remainder)
    assert [text[a:b] for _, a, b in private.disguised_spans(text, plain)] == [value]
    assert private.redacted(text) == "write to [EMAIL], please"


@pytest.mark.parametrize("text", [
    "look at this dot. at the one two", "meet at nine", "un, un, un, un, un, un, un, un, un", "café – “naïve”", "Привет мир"])
def test_clean_texts_stay(text):
    assert private.plain_spans(text) + private.disguised_spans(text, []) == []
    assert private.redacted(text) == text


def test_table_with_odd_rows(documents):
    long = "x" * 200_000 + " bob@example.org " + "1" * 50_000
    docs = documents(None, "", long, "a@b.co +1 202 555 0100", "a@b.co +1 202 555 0100")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private.personal_data(docs).collect()}
    assert found == {0: [], 1: [], 2: [("email", 200_001, 200_016, False)],
                     3: [("email", 0, 6, False), ("phone", 7, 22, False)],
                     4: [("email", 0, 6, False), ("phone", 7, 22, False)]}
    clean = {r.doc_id: r.text for r in private.redact(docs).collect()}
    assert clean[0] is None and clean[1] == "" and clean[3] == "[EMAIL] [PHONE]"
    assert private.personal_data(documents()).collect() == []
