"""Packing tokenised documents into training sequences with little padding.

Documents are cut only where they exceed a sequence. Full pieces fill a sequence alone;
the others are packed first-fit decreasing: longest first, each into the first sequence
that still has room, found in a tournament tree over the sequences' free space. This runs
independently in groups of randomly dealt pieces, so that no task sees the whole corpus
and each group has the whole range of lengths.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from casewise.llm.common import by_size, stored, utf8

#: Characters tokenised at a time, and distinct words remembered by a worker.
BATCH_CHARS = 500_000
REMEMBERED = 900_000
#: Words given to the tokenizer at a time; its own results take much memory.
CALL_WORDS = 2_000
#: The first character after the Latin letters that no tokenizer changes or splits.
LATIN_END = 0x250


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins text across white space.

    Each distinct word goes through the tokenizer once. Words are compared with A-Z in lower
    case if the tokenizer lowers case itself, but for texts with one of its special tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Normalising and splitting leave a word of small Latin letters as it is, and take
        # longer than its merges. So such words go to the model alone, as it writes their bytes.
        self.model = tokenizer.model
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(LATIN_END)) if c.isalpha()}
        probe = ["abc", "éß", "internationalisation"]
        self.splits = self.plain(probe) != [self.merged(word) for word in probe]
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.lowers = self.plain(["Ab"]) == self.plain(["ab"])
        self.apart = self.plain(["ab", "."]) == [self.plain(["ab."])[0][:-4], self.plain(["ab."])[0][-4:]]
        if b"".join(self.plain(["ab", "cd"])) != self.plain([" ab \n cd"])[0]:
            raise ValueError("the tokenizer keeps white space or joins words")
        self.known: dict[bytes, bytes] = {}

    def plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for i in range(0, len(texts), CALL_WORDS)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + CALL_WORDS], add_special_tokens=False)]

    def merged(self, word: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(word.translate(self.written))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, new: list[bytes]) -> None:
        texts = [w.decode("utf-8", "surrogatepass") for w in new]
        others = []
        for word, text in zip(new, texts):
            if not self.splits and text.isalpha() and text.islower() and (text.isascii() or ord(max(text)) < LATIN_END):
                self.known[word] = self.merged(text)
            else:
                others.append((word, text))
        self.known.update(zip([word for word, _ in others], self.plain([text for _, text in others])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = []
        for raw in map(utf8, texts):
            lower = raw.lower() if self.lowers else raw
            cut.append((raw if any(s in lower for s in self.special) else lower).split())
        new = set().union(*cut).difference(self.known)
        # A word with a full stop or comma at its end is the word and that mark.
        ended = {w for w in new if self.apart and w[-1:] in b".," and w[-2:-1].isalpha()}
        bare = new - ended | {w[:-1] for w in ended} | {w[-1:] for w in ended}
        self.learn([w for w in bare if w not in self.known])
        for w in ended:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]
        return [b"".join(map(self.known.__getitem__, w)) for w in cut]


_workers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``text`` and cut each document into pieces of at most ``capacity`` ids.

    Per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``doc_tokens``
    (all its document's ids, ``end_id`` included) and ``ids`` (little-endian unsigned 32-bit).
    A null text counts as empty and has the end id only.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each core has a worker already; more threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_path not in _workers:
            _workers[tokenizer_path] = WordTokenizer(Tokenizer.from_str(source.value))
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in by_size(batch, BATCH_CHARS):
                rows, starts, totals, pieces = [], [], [], []
                for row, ids in enumerate(_workers[tokenizer_path].encode(part["text"].to_pylist())):
                    ids += last
                    for at in range(0, len(ids), 4 * capacity):
                        rows.append(row)
                        starts.append(at // 4)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[at:at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()).take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


class FreeSpace:
    """A tournament tree over the free space of bins: each node holds the largest below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin that has room; the bin and its free space before."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            node += tree[node] < size
        free, found = tree[node], node - self.leaves
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
        return found, free


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there. Equal lengths keep their order."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    space = FreeSpace(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        found, free = space.place(int(lengths[i]))
        bins[i], offsets[i] = found, capacity - free
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Pieces of one sequence follow each other from offset 0 without a gap. Other columns are
    kept. Groups hold about ``group_rows`` pieces whatever the size of the corpus.
    """
    pieces = stored(pieces, "pieces")
    groups = pieces.count() // group_rows + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return dealt.groupBy("_group").applyInPandas(run, schema)
