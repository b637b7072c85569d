"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are matched in the text as it stands. Disguised ones are found by
transducers that rewrite the text and keep, for every character, the source characters
it stands for: look-alike letters, compatibility forms and invisible characters become
plain ones; then "(at)", "[dot]" or "name at host dot tld" become marks, and runs of
spelled digits become numbers. The same patterns run over the rewritten text, and their
spans are mapped back. A disguised span must hold rewritten text and reach beyond the plain
spans of its kind: a disguise often leaves a plain remainder, which stays a span of its own
within the whole one. Texts without disguises keep exactly their plain spans.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every number pattern lies within one such run, so each is searched there only.
NUMBER_RUN = re.compile(r"[0-9][0-9 ().-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν",
    "ABESIJKMHOPCTXaesijopcyxdqwABEZHIKMNOPTYXoiv")
UNUSUAL = re.compile("[^\x00-\xff’‘“”–—…€]|\xad")
#: Digits as words in English, French, German and Spanish.
DIGIT_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "zéro": 0, "un": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "null": 0, "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9}
_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
_BRACKET = r"[\[({{<]\s*(?:{})\s*[\])}}>]"
_DOT = rf"(?:\s*{_BRACKET.format('dot|punkt|point|punto|[.]')}\s*|\s+(?:dot|punkt|punto)\s+)"
#: Cheap signs of a disguise; most texts have none and are not rewritten.
SIGNS = re.compile(
    rf"{_BRACKET.format('at|arroba|@|dot|punkt|point|punto|[.]')}|\s(?:dot|punkt|punto)\s"
    rf"|(?:[\s,-]|^){_WORD}[ ,-]{{1,2}}{_WORD}[ ,-]", re.IGNORECASE)
DISGUISE = re.compile(
    rf"(?P<digits>\b(?:plus\s+)?{_WORD}(?:(?:[ ,-]{{1,2}}|\s+dot\s+){_WORD}){{2,}}\b)"
    rf"|(?P<at>\s*{_BRACKET.format('at|arroba|@')}\s*"
    rf"|(?<=[\w-])\s+(?:at|arroba)\s+(?=[\w-]+{_DOT}[\w-]))"
    rf"|(?P<dot>(?<=\w){_DOT}(?=\w))", re.IGNORECASE)
#: Spelled digits that make a phone number without a plus sign.
SPELLED_PHONE = 8


def luhn(digits: str) -> bool:
    twice = "0246813579"
    return sum(int(twice[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind, without overlaps, in the order of ``KINDS`` and position.

    Matches that fail their check are dropped and not tried again from a later start.
    """
    emails, ips, cards, phones = [], [], [], []
    after, at = 0, text.find("@")
    while at >= 0:
        if at >= after:
            start = after + len(text[after:at].rstrip(LOCAL_PART))
            domain = DOMAIN.match(text, at + 1)
            if start < at and domain:
                emails.append(("email", start, domain.end()))
            after = domain.end() if start < at and domain else at + 1
        at = text.find("@", at + 1)
    for run in NUMBER_RUN.finditer(text):
        start, end = run.span()
        if end - start < 3:
            continue
        for m in IP.finditer(text, start, end):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                ips.append(("ip", *m.span()))
        for m in CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(("card", *m.span()))
        if start and text[start - 1] == "+":
            number = run[0].rstrip(" ().-")
            if len(number) >= 3 and 8 <= sum(map(str.isdigit, number)) <= 15:
                phones.append(("phone", start - 1, start + len(number)))
    return emails + ips + cards + phones


class Tape:
    """A rewritten text; each character knows the source span it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1
        self.changed = np.zeros(len(text), bool)

    def rewrite(self, pattern: re.Pattern, value: Callable[[re.Match], str]) -> None:
        texts, starts, ends, changed, last = [], [], [], [], 0
        for m in [*pattern.finditer(self.text), None]:
            a, b = m.span() if m else (len(self.text), len(self.text))
            new = value(m) if m else ""
            texts += [self.text[last:a], new]
            starts += [self.starts[last:a], np.repeat(self.starts[a:a + 1], len(new))]
            ends += [self.ends[last:a], np.repeat(self.ends[b - 1:b], len(new))]
            changed += [self.changed[last:a], np.ones(len(new), bool)]
            last = b
        self.text, self.starts, self.ends, self.changed = (
            "".join(texts), np.concatenate(starts), np.concatenate(ends), np.concatenate(changed))


def plain_character(m: re.Match) -> str:
    if unicodedata.category(m[0]) in ("Cf", "Mn"):
        return ""
    looks = m[0].translate(LOOKALIKES)
    if looks != m[0]:
        return looks
    if (digit := unicodedata.decimal(m[0], None)) is not None:
        return str(digit)
    return unicodedata.normalize("NFKC", m[0])


def plain_mark(m: re.Match) -> str:
    if m.lastgroup != "digits":
        return "@" if m.lastgroup == "at" else "."
    found = [w for w in re.findall(r"\w+", m[0].lower()) if w != "plus"]
    number = "".join("." if w == "dot" else str(DIGIT_WORDS[w]) for w in found)
    if len(set(number)) == 1:  # one word said again and again is no number
        return m[0]
    alone = number.isdigit() and SPELLED_PHONE <= len(number) < 16 and len(set(number)) > 3
    return "+" * (alone or m[0].lower().startswith("plus")) + number


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans found only after rewriting, as positions in ``text``."""
    unusual = UNUSUAL.search(text)
    if not unusual and not SIGNS.search(text):
        return []
    tape = Tape(text)
    if unusual:
        tape.rewrite(UNUSUAL, plain_character)
    tape.rewrite(DISGUISE, plain_mark)
    found = []
    for kind, a, b in plain_spans(tape.text):
        start, end = int(tape.starts[a]), int(tape.ends[b - 1])
        rewritten = tape.changed[a:b].any() or end - start > b - a  # longer where characters were left out
        if rewritten and not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end))
    return found


def redacted(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    plain = plain_spans(text)
    spans = sorted((a, b, kind) for kind, a, b in plain + disguised_spans(text, plain))
    parts, last = [], 0
    for a, b, kind in spans:
        if a >= last:
            parts += [text[last:a], f"[{kind.upper()}]"]
        last = max(last, b)
    return "".join(parts) + text[last:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn("text", replace("text"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of (kind, start, end, disguised).

    Positions count code points, ends are exclusive. Spans are ordered by kind, as in
    ``KINDS``, and start. A null text counts as empty and has no spans.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans(text: str) -> list[tuple]:
        plain = plain_spans(text)
        found = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)]
        return [dict(zip(("kind", "start", "end", "disguised"), s))
                for s in sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(t or "") for t in batch["text"].to_pylist()], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), found], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long, disguised boolean>>")
