"""Encoding and decoding with a SentencePiece BPE model, by vectorised merge rounds.

Texts are cut where a space mark follows another character; no piece spans such a cut.
The distinct segments of a batch lie in one flat array of symbols. Each round finds the
best pair of every segment, merges its leftmost occurrence in all segments at once and
compacts the arrays, until no pair is left. One merge per segment and round keeps the
order in which the pairs of a segment are merged, so ids equal the model's own.
Segments of more than ``LONG`` symbols, rare in prose, take the same merges from a heap.

The model's vocabulary is read with the ``sentencepiece`` library; encoding and decoding
are done here. Models that normalise text other than by marking spaces are refused.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from casewise.llm.common import by_size

SPACE = "▁"
LONG = 256
NONE = np.iinfo(np.int32).max
#: Characters encoded at a time, and distinct segments remembered by a worker.
BATCH_CHARS = 2_000_000
REMEMBERED = 400_000

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass
class PieceModel:
    """A model's vocabulary as arrays: pairs of symbols with the piece they make and its rank."""

    pieces: list[str]
    kinds: list[str]
    byte_ids: np.ndarray
    end_id: int
    symbol_of: dict[str, int]
    pair_keys: np.ndarray
    pair_made: np.ndarray
    pair_rank: np.ndarray

    @classmethod
    def read(cls, path: str) -> PieceModel:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "  Ａ́ x "
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path} normalises text; only models that keep it as it is are supported")
        ids = range(len(library))
        pieces = [library.id_to_piece(i) for i in ids]
        kinds = ["byte" if library.is_byte(i) else "control" if library.is_control(i)
                 else "unknown" if library.is_unknown(i) else "text" for i in ids]
        bytes_ = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        symbol_of = {p: i for i, p in enumerate(pieces) if kinds[i] == "text"}
        # Equal scores share a rank, and the leftmost of equal pairs is merged first.
        ranks = np.unique([-library.get_score(i) for i in ids], return_inverse=True)[1]
        pairs = sorted((symbol_of[p[:k]] * len(pieces) + symbol_of[p[k:]], i) for p, i in symbol_of.items()
                       for k in range(1, len(p)) if p[:k] in symbol_of and p[k:] in symbol_of)
        made = np.array([i for _, i in pairs], np.int64)
        return cls(pieces, kinds, np.array(bytes_, np.int32), library.eos_id(), symbol_of,
                   np.array([k for k, _ in pairs], np.int64), made, ranks[made].astype(np.int32))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions in the pair table; the table's length where the symbols make no piece."""
        size = len(self.pieces)
        key = left * size + right
        at = np.searchsorted(self.pair_keys, key)
        at[at == len(self.pair_keys)] = 0
        return np.where((self.pair_keys[at] == key) & (left < size) & (right < size), at, len(self.pair_keys))


class Encoder:
    """Encodes texts, remembering the ids of segments seen before."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}
        self.rank = np.append(model.pair_rank, NONE)
        self.made = np.append(model.pair_made, -1)
        size = len(model.pieces)
        # A character outside the vocabulary is a symbol of its own, above all pieces.
        self.first = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in model.symbol_of.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i

    def encode(self, texts: list[str], end: bool = True) -> list[np.ndarray]:
        """The ids of each text, with the end id last if ``end``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = re.compile(f"{SPACE}+[^{SPACE}]*").findall
        segments = [cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if new := [s for s in set().union(*segments) if s not in self.known]:
            self.known.update(zip(new, self.merge(new)))
        last = np.array([self.model.end_id] * end, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, s)) + last, np.int32) for s in segments]

    def merge(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, as the bytes of an int32 array."""
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        codes = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol, owner = self.first[codes], np.repeat(np.arange(len(segments)), sizes)
        done_symbols, done_owners = [], []
        if (sizes > LONG).any():
            long = sizes[owner] > LONG
            for i in np.flatnonzero(sizes > LONG):
                merged = self.merge_long(symbol[owner == i])
                done_symbols.append(merged)
                done_owners.append(np.full(len(merged), i))
            symbol, owner = symbol[~long], owner[~long]
        at = np.full(len(symbol), len(self.model.pair_keys))
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        at[inner] = self.model.pair(symbol[inner], symbol[inner + 1])
        while len(symbol):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[start, len(owner)])
            rank = self.rank[at]
            best = np.minimum.reduceat(rank, start)
            over = np.repeat(best == NONE, size)
            if over.any():
                done_symbols.append(symbol[over])
                done_owners.append(owner[over])
                symbol, owner, at, rank = symbol[~over], owner[~over], at[~over], rank[~over]
                best, size = best[best != NONE], size[best != NONE]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            hit = hit[np.r_[True, owner[hit[1:]] != owner[hit[:-1]]]]
            symbol[hit] = self.made[at[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            hit -= np.arange(len(hit))
            symbol, owner, at = symbol[keep], owner[keep], at[keep]
            for left in (hit, hit[hit > 0] - 1):
                at[left] = len(self.model.pair_keys)
                left = left[left + 1 < len(symbol)]
                left = left[owner[left] == owner[left + 1]]
                at[left] = self.model.pair(symbol[left], symbol[left + 1])
        symbols, owners = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return self.ids(symbols[order], np.bincount(owners, minlength=len(segments)))

    def merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The same merges for one long segment, taken from a heap of its pairs."""
        none = len(self.model.pair_keys)
        pairs = dict(zip(self.model.pair_keys.tolist(), range(none)))
        size, symbols = len(self.model.pieces), symbol.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                left, right = symbols[i], symbols[after[i]]
                at = pairs.get(left * size + right, none) if max(left, right) < size else none
                if at < none:
                    heapq.heappush(heap, (int(self.rank[at]), i, left, right))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] == left and j < len(symbols) and symbols[j] == right:
                symbols[i], symbols[j] = int(self.made[pairs[left * size + right]]), -1
                after[i] = after[j]
                if after[i] < len(symbols):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return np.array([s for s in symbols if s >= 0], np.int64)

    def ids(self, symbols: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Cut ``symbols`` into segments; characters outside the vocabulary become byte pieces."""
        size = len(self.model.pieces)
        ends = np.cumsum(counts)
        flat = symbols.astype(np.int32).tobytes()
        parts = [flat[4 * (e - n):4 * e] for n, e in zip(counts.tolist(), ends.tolist())]
        strange = np.flatnonzero(symbols >= size)
        for i in np.unique(np.searchsorted(ends, strange, "right")):
            own = symbols[ends[i] - counts[i]:ends[i]].tolist()
            parts[i] = b"".join(
                np.int32(s).tobytes() if s < size else
                self.model.byte_ids[list(chr(s - size).encode("utf-8", "surrogatepass"))].tobytes() for s in own)
        return parts


class Decoder:
    """Turns ids back into text. Bytes that are no valid UTF-8 become U+FFFD each."""

    def __init__(self, model: PieceModel):
        value = {b: bytes([n]) for n, b in enumerate(model.byte_ids.tolist())}
        text = {"text": lambda i: model.pieces[i].replace(SPACE, " ").encode(), "byte": value.get,
                "control": lambda i: b"", "unknown": lambda i: " ⁇ ".encode()}
        self.table = [text[kind](i) for i, kind in enumerate(model.kinds)]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "each-byte")
        return text.removeprefix(" ")


_workers: dict[str, tuple[Encoder, Decoder]] = {}


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: ``doc_id``, its ``ids`` with the end id last, and the text ``decoded`` from them.

    A null text counts as empty and has the end id only. ``model_path`` is read once, where
    the job is started; tasks get the vocabulary with their code.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.read(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _workers:
            _workers[model_path] = Encoder(model.value), Decoder(model.value)
        encoder, decoder = _workers[model_path]
        for batch in batches:
            for rows in by_size(batch, BATCH_CHARS):
                ids = encoder.encode([t or "" for t in rows["text"].to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array(map(decoder.decode, ids), pa.string(), size=len(ids))],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
