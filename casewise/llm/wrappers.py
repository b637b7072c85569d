"""Main text of web pages, through a wrapper inferred for each host.

A page is read as a stream of text blocks, each named by the path of elements around it.
The pages of a host follow a template. Its wrapper is a regular expression without unions
that matches them all: a sequence of fields, some optional, some repeated, each holding
either fixed text or a slot. Blocks that nearly all pages with such a path agree on are
fixed text. Between two of them, blocks of one path are a slot, repeated if a page has
several. The streams are then aligned one after another, and where they differ, the fields
that only one side has become optional.

Each block of a page is matched with a field of the wrapper. Fixed text and fields made of
links belong to the template, so a notice between the paragraphs of every article goes. Of
the rest, the page's article is what lies in its article element or in its main part, the
longer of both, without parts that name themselves navigation, advertising, comments and
the like; on pages with neither, it is all that remains.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.common import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var".split())
#: Elements whose content is no text of the page.
UNSEEN = set("script style noscript template svg iframe object head title textarea select math canvas".split())
#: An element that one of these opens inside of ends there.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
ASIDE_ELEMENTS = set("nav header footer aside form menu dialog button".split())
#: A class, id or role names an aside if it has one of these words and else only words of place and form.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banners?|nav|navbar|navigation|menus?|breadcrumbs?|headers?|masthead|footers?|"
    r"sidebars?|asides?|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|newsletters?|subscri\w*|signup|login|"
    r"comments?|disqus|reply|replies|respond|share|sharing|social|related|recommend\w*|teasers?|pagination|pager|"
    r"toolbar|widgets?|search|form|contentinfo|complementary")
PLACE_WORD = re.compile(
    r"\d+|area|articles?|bar|block|body|bottom|box|buttons?|container|content|icons?|inner|items?|left|links?|list|main|"
    r"outer|page|panel|posts?|right|section|site|stories|text|thread|this|top|user|wrap|wrapper")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
HEADING_NAME = re.compile(r"(?:article|entry|post|story|page|content)[-_]?header", re.IGNORECASE)
#: Elements around the article. Their names describe the whole page, as in "search" or "has-sidebar".
AROUND = set("html body main".split())
ARTICLE_NAMES = re.compile(r"(?:^|[^a-z])(?:article|main|post|entry|story|content)(?:$|[^a-z])", re.IGNORECASE)
#: Text is fixed if so many pages, and such a share of those with text at its path, have it.
AGREEING = 3
AGREEING_SHARE = 0.9
#: Pages of one host that are aligned together; wrappers of more pages meet afterwards.
PAGES_TOGETHER = 1000


@lru_cache(maxsize=100_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role such as "related-posts" stands for a part beside the article."""
    words = [w.lower() for w in NAME_WORD.findall(name)]
    return bool(ASIDE_WORD.fullmatch("".join(words))) or (
        any(map(ASIDE_WORD.fullmatch, words)) and all(ASIDE_WORD.fullmatch(w) or PLACE_WORD.fullmatch(w) for w in words))


@dataclass
class Block:
    path: str
    text: str
    linked: int


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, white space made single, character references decoded.

    A path part is an element's name with its classes, id and role; digits count as equal.
    """
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            found.append(Block("/".join(part for _, part in stack if part), text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if any(name == "a" for name, _ in stack):
            linked += len(text.strip())

    page = page or ""
    while m := MARKUP.search(page, at):
        if m.start() > at:
            say(page[at:m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            if any(n == name for n, _ in stack):
                if name not in INLINE:
                    close_block()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in ("svg", "math") and m[3].endswith("/"):
            continue
        if name in UNSEEN:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else at if name == "head" else len(page)
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[3])) if m[3] else ""
        part = ".".join([name, *re.sub(r"\d+", "0", names).split()])
        if name in INLINE:
            if any(map(names_aside, names.split())):
                close_block()
            else:
                part = ""
        elif name == "br" or name in VOID and name != "hr":
            pieces.append(" ")
            continue
        else:
            close_block()
            ends = ENDED_BY.get(name, set()) | {"p"}
            open_ = [i for i, (n, _) in enumerate(stack) if n in ends]
            within = max((i for i, (n, _) in enumerate(stack) if n in ("ul", "ol", "dl", "table")), default=-1)
            if open_ and open_[-1] > within:
                del stack[open_[-1]:]
        if name not in VOID:
            stack.append((name, part))
    if at < len(page):
        say(page[at:])
    close_block()
    return found


@dataclass
class Field:
    """A field of a wrapper: ``mark`` is the hash of its fixed text, None for a slot.

    ``pages`` have it, with ``blocks`` in all, ``linked`` of them mostly links.
    """

    path: str
    mark: int | None
    pages: int
    repeated: bool
    blocks: int
    linked: int

    @property
    def key(self) -> tuple[str, int | None]:
        return self.path, self.mark

    def with_(self, other: Field) -> Field:
        return replace(self, pages=self.pages + other.pages, repeated=self.repeated or other.repeated,
                       blocks=self.blocks + other.blocks, linked=self.linked + other.linked)

    def in_template(self) -> bool:
        return self.mark is not None or 2 * self.linked > self.blocks


@dataclass
class Wrapper:
    pages: int
    fields: list[Field]

    def expression(self) -> str:
        """The wrapper as a regular expression over paths; ``#`` is a slot, ``=`` fixed text."""
        return " ".join(f"{f.path}({'#' if f.mark is None else '='})"
                        + ("+" if f.repeated else "") + ("?" if f.pages < self.pages else "") for f in self.fields)

    def dump(self) -> str:
        return json.dumps([self.pages, [astuple(f) for f in self.fields]])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        pages, fields = json.loads(text)
        return cls(pages, [Field(*f) for f in fields])


#: A block as the alignment sees it: its path, the hash of its text, and whether it is mostly links.
Token = tuple[str, int, bool]


def tokens(found: list[Block]) -> list[Token]:
    return [(b.path, xxhash.xxh64_intdigest(b.text.encode("utf-8", "surrogatepass")) >> 1, 2 * b.linked > len(b.text))
            for b in found]


def fixed_texts(streams: list[list[Token]]) -> set[tuple[str, int]]:
    """Path and hash of the texts that nearly all pages with such a path have."""
    texts = Counter(key for stream in streams for key in {(path, mark) for path, mark, _ in stream})
    paths = Counter(path for stream in streams for path in {path for path, _, _ in stream})
    return {key for key, n in texts.items() if n >= max(AGREEING, AGREEING_SHARE * paths[key[0]])}


def page_fields(stream: list[Token], fixed: set[tuple[str, int]]) -> tuple[list[Field], list[int]]:
    """The page's own fields, and the field of each block.

    Between two fixed texts, all blocks of one path share a slot.
    """
    fields: list[Field] = []
    places: list[int] = []
    slots: dict[str, int] = {}
    for path, mark, linked in stream:
        known = (path, mark) in fixed
        if known:
            slots.clear()
        if known or path not in slots:
            if not known:
                slots[path] = len(fields)
            places.append(len(fields))
            fields.append(Field(path, mark if known else None, 1, False, 1, int(linked)))
        else:
            at = slots[path]
            places.append(at)
            fields[at] = replace(fields[at], repeated=True, blocks=fields[at].blocks + 1, linked=fields[at].linked + linked)
    return fields, places


def matches(left: list[Field], right: list[Field]) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, [f.key for f in left], [f.key for f in right], autojunk=False).get_opcodes()


def aligned(left: Wrapper, right: Wrapper) -> Wrapper:
    """A wrapper for the pages of both. Fields that only one has become optional in place."""
    fields: list[Field] = []
    for how, a, b, c, d in matches(left.fields, right.fields):
        fields += [f.with_(g) for f, g in zip(left.fields[a:b], right.fields[c:d])] if how == "equal" else (
            left.fields[a:b] + right.fields[c:d])
    return Wrapper(left.pages + right.pages, fields)


def inferred(streams: list[list[Token]]) -> Wrapper:
    """The wrapper of these pages. Pages of one shape are put together before shapes are aligned."""
    fixed = fixed_texts(streams)
    shapes: dict[tuple, Wrapper] = {}
    for stream in streams:
        fields, _ = page_fields(stream, fixed)
        shape = tuple(f.key for f in fields)
        new = Wrapper(1, fields)
        shapes[shape] = aligned(shapes[shape], new) if shape in shapes else new
    return met(list(shapes.values()))


def met(wrappers: list[Wrapper]) -> Wrapper:
    """One wrapper for the pages of several, whatever their order: the commonest come first."""
    return reduce(aligned, sorted(wrappers, key=lambda w: (-w.pages, w.dump())))


@lru_cache(maxsize=100_000)
def part_of_page(path: str) -> tuple[str, str]:
    """Where a path lies: "article", "main", "plain", "enclosed" or "aside", and the path of its holder.

    It is "enclosed" if only an element around the article or main part is an aside, or if it is an
    article within another one, as reader comments are.
    """
    parts = [p.split(".") for p in path.split("/")]

    def aside(inner: list[list[str]], headings: bool) -> bool:
        """``headings``: headers belong to the article."""
        return any((p[0] in ASIDE_ELEMENTS and not (p[0] == "header" and (headings or any(map(HEADING_NAME.search, p[1:]))))
                    or any(names_aside(n) and not HEADING_NAME.fullmatch(n) and not (headings and n == "header") for n in p[1:]))
                   for p in inner if p[0] not in AROUND)

    articles = [i for i, p in enumerate(parts) if p[0] == "article" or p[0] != "body" and "article" in p[1:]]
    mains = [i for i, p in enumerate(parts) if p[0] == "main"] or [
        i for i, p in enumerate(parts) if p[0] not in ("html", "body") and any(map(ARTICLE_NAMES.search, p[1:]))
        and not any(map(names_aside, p[1:]))]
    if not articles and not mains:
        return "aside" if aside(parts, False) else "plain", ""
    kind, at = ("article", articles[0]) if articles else ("main", mains[0])
    holder = "/".join(".".join(p) for p in parts[:at + 1])
    if any(map(names_aside, parts[at][1:])) and parts[at][0] != "main" or aside(
            parts[at + 1:], parts[at][0] in ("article", "main") or kind == "article"):
        return "aside", ""
    if {p[0] for p in parts[:at]} & {"nav", "aside", "footer"}:
        return "aside", ""
    nested = parts[at][0] == "article" and any(p[0] == "article" for p in parts[at + 1:])
    return ("enclosed", "") if nested or aside(parts[:at], False) else (kind, holder)


def length(found: list[tuple[Block, Field | None]]) -> int:
    return sum(len(b.text) for b, _ in found)


def article(page: str | None, wrapper: Wrapper) -> str:
    """The page's main text, found through the fields that its blocks match.

    If fixed text makes up most of an article, its pages are copies of each other, and it stays whole.
    """
    found = blocks(page)
    own, places = page_fields(tokens(found), {f.key for f in wrapper.fields if f.mark is not None})
    field_of: dict[int, Field] = {}
    for how, a, b, c, _ in matches(own, wrapper.fields):
        if how == "equal":
            field_of.update((a + i, wrapper.fields[c + i]) for i in range(b - a))
    # Text known to be fixed is so wherever the page has it.
    matched = [field_of.get(at, own[at] if own[at].mark is not None else None) for at in places]
    parts: dict[tuple[str, str], list[tuple[Block, Field | None]]] = {}
    for b, field in zip(found, matched):
        parts.setdefault(part_of_page(b.path), []).append((b, field))
    held = [blocks_ for (kind, _), blocks_ in parts.items() if kind in ("article", "main")]
    if held:
        chosen = max(held, key=length)
        rest = [(b, f) for b, f in chosen if f is None or f.mark is None]
        rest = rest if 2 * length(rest) > length(chosen) else chosen
    else:
        plain = parts.get(("plain", ""), [])
        rest = [(b, f) for b, f in plain if f is None or not f.in_template()] or plain
        rest = max(rest, parts.get(("enclosed", ""), []), key=length)
    return "\n\n".join(b.text for b, _ in rest)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The ``wrapper`` of each ``host``.

    Only paths and hashes of the blocks are shuffled. The pages of a large host are dealt to groups of
    about ``PAGES_TOGETHER``, whose wrappers then meet in two steps.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [list(zip(*tokens(blocks(page.as_py())))) or [(), (), ()] for page in batch["html"]]
            path, mark, linked = zip(*streams) if streams else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(path, pa.list_(pa.string())), pa.array(mark, pa.list_(pa.int64())),
                 pa.array(linked, pa.list_(pa.bool_()))], ["host", "path", "mark", "linked"])

    def infer(rows: pa.Table) -> pa.Table:
        streams = [list(zip(*stream)) for stream in zip(*(rows[c].to_pylist() for c in ("path", "mark", "linked")))]
        return pa.table({"host": rows["host"][:1], "part": rows["part"][:1], "wrapper": [inferred(streams).dump()]})

    def meet(rows: pa.Table) -> pa.Table:
        wrapper = met([Wrapper.load(w) for w in rows["wrapper"].to_pylist()])
        return pa.table({"host": rows["host"][:1], "wrapper": [wrapper.dump()]})

    large = pages.groupBy("host").count().where(F.col("count") > PAGES_TOGETHER).select(
        "host", F.ceil(F.col("count") / PAGES_TOGETHER).alias("parts"))
    streams = pages.select("host", "html").mapInArrow(
        read, "host string, path array<string>, mark array<long>, linked array<boolean>")
    part = F.pmod(F.xxhash64("path", "mark"), F.coalesce("parts", F.lit(1)))
    # Without the repartition, the join's partitions by host alone would serve the groups too.
    found = (streams.join(stored(large, "large-hosts"), "host", "left").withColumn("part", part).drop("parts")
             .repartition("host", "part").groupBy("host", "part").applyInArrow(lambda rows: infer(rows), "host string, part long, wrapper string"))
    found = found.groupBy("host", F.floor(F.col("part") / 1000)).applyInArrow(
        lambda rows: meet(rows), "host string, wrapper string")
    return found.groupBy("host").applyInArrow(lambda rows: meet(rows), "host string, wrapper string")


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url`` and the article's ``text``, its blocks joined by an empty line.

    The text is empty for pages that are null or have no article. Pages whose url is null or
    names no host share one wrapper. The wrappers are written first, so that Spark knows their
    size and moves the pages only if it is too large to broadcast.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    named = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(maxsize=1000)(Wrapper.load)
        for batch in batches:
            texts = [article(page.as_py(), load(wrapper.as_py())) for page, wrapper in zip(batch["html"], batch["wrapper"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    wrappers = stored(host_wrappers(named), "wrappers")
    return named.join(wrappers, "host").drop("host").mapInArrow(read, "page_id long, url string, text string")
