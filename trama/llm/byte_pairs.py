"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split into words by the vocabulary's pattern. Each distinct word is
a sequence of bytes whose neighbours merge in the order of their ranks until no
merge is left; words met before come from a bounded cache. Decoding
concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from trama.llm.arrow_text import text_slices

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A space with white space (or the end) on both sides, and one with none on either.
INNER_SPACE = re.compile(rf"[{_SPACE}] (?:[{_SPACE}]|\Z)")
SINGLE_SPACE = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
CACHED_WORDS = 1_000_000
#: Longer words are merged one by one.
WIDEST = 64
NEVER = 2**31 - 1
_encoders: dict[int, "RankEncoder"] = {}


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Read a vocabulary of base64 tokens and ranks, one to a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank, the leftmost first, until none is a token.

    A heap of possible merges makes it n log n steps for a word of n bytes.
    """
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at an index
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not j or j == n or j >= stop or end[j] != stop:
            continue  # one of the two parts has merged otherwise
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(word[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    return [ranks[word[i:e]] for i, e in enumerate(end) if e]


class Merges:
    """Merges many words at once: each step makes the next merge of every word that has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {(a << 32) | b: rank for token, rank in ranks.items() for k in range(1, len(token))
                 if (a := ranks.get(token[:k])) is not None and (b := ranks.get(token[k:])) is not None}
        self.keys = np.array(sorted(pairs) or [-1])
        self.values = np.array([pairs.get(k, NEVER) for k in self.keys.tolist()], np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        every = np.arange(256)
        self.first = self.rank_of(self.bytes[np.repeat(every, 256)], self.bytes[np.tile(every, 256)]).reshape(256, 256)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what two tokens make together."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], np.int32(NEVER))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as bytes of 32-bit numbers."""
        out = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            rank = self.ranks.get(word)
            if rank is not None:
                out[k] = array("i", [rank]).tobytes()
            elif len(word) > WIDEST:
                out[k] = array("i", merge_long(word, self.ranks)).tobytes()
            else:
                by_width.setdefault(-(-len(word) // 8) * 8, []).append(k)
        for width, rows in by_width.items():
            for part in range(0, len(rows), 16_384):
                self._merge_rows(words, np.array(rows[part:part + 16_384]), width, out)
        return out

    def _merge_rows(self, words: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
        data = np.frombuffer(b"".join([words[k].ljust(width, b"\0") for k in rows]), np.uint8).reshape(-1, width)
        size = np.array([len(words[k]) for k in rows])
        column = np.arange(width)
        ids = self.bytes[data]
        pairs = np.full(ids.shape, NEVER, np.int32)  # what a token makes with the next one
        pairs[:, :-1] = np.where(column[1:] < size[:, None], self.first[data[:, :-1], data[:, 1:]], NEVER)
        while len(rows):
            each = np.arange(len(rows))
            at = pairs.argmin(1)
            best = pairs[each, at]
            done = best == NEVER
            if done.any():
                flat, ends = ids[done][column < size[done][:, None]].tobytes(), 4 * np.cumsum(size[done])
                for k, a, b in zip(rows[done].tolist(), (ends - 4 * size[done]).tolist(), ends.tolist(), strict=True):
                    out[k] = flat[a:b]
                left = ~done
                rows, size, ids, pairs, at, best = rows[left], size[left], ids[left], pairs[left], at[left], best[left]
                each = each[:len(rows)]
            # The next token goes, and those after it move up.
            later = column[:-1] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            pairs[:, :-1] = np.where(later, pairs[:, 1:], pairs[:, :-1])
            ids[each, at] = best
            size = size - 1
            after = np.minimum(at + 1, width - 1)
            pairs[each, at] = np.where(at + 1 < size, self.rank_of(best, ids[each, after]), NEVER)
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            pairs[inner, before] = self.rank_of(ids[inner, before], best[inner])


class RankEncoder:
    """Texts to ids, as bytes of 32-bit numbers; what was met before comes from a bounded cache.

    A word never reaches over a space between two other characters, and white
    space before such a space is a word of its own, as at the end of a text. So
    texts are cut at their spaces, unless one has white space on both sides.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}  # what follows a space, to the ids of both

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) + len(self.words) > CACHED_WORDS:
            self.pieces.clear()
            self.words.clear()
        cut = [SINGLE_SPACE.split(text) if INNER_SPACE.search(text) else text.split(" ") for text in texts]
        firsts = [SPLIT.findall(pieces.pop(0)) for pieces in cut]
        new = {piece: [" " + piece] if piece.isalpha() else SPLIT.findall(" " + piece)
               for piece in set(chain.from_iterable(cut)).difference(self.pieces)}
        words = list(set(chain(chain.from_iterable(new.values()), chain.from_iterable(firsts))).difference(self.words))
        self.words.update(zip(words, self.merges.merge([word.encode() for word in words]), strict=True))
        word, piece = self.words.__getitem__, self.pieces.__getitem__
        self.pieces.update((text, b"".join(map(word, found))) for text, found in new.items())
        return [b"".join(map(word, first)) + b"".join(map(piece, pieces)) for first, pieces in zip(firsts, cut, strict=True)]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return doc_id and ids (array of int) of every text.

    A null or empty text has no ids. Repeated rows and null doc_ids stay as
    they are; other columns are ignored.
    """
    lines = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(lines)
        encoder = _encoders.get(key) or _encoders.setdefault(key, RankEncoder(parse_ranks(lines)))
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                ids = encoder.encode([text or "" for text in rows["text"].to_pylist()])
                ends = array("i", [0])
                for x in ids:
                    ends.append(ends[-1] + len(x) // 4)
                data = b"".join(ids)
                values = pa.Array.from_buffers(pa.int32(), len(data) // 4, [None, pa.py_buffer(data)])
                ends = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
                yield pa.record_batch([rows["doc_id"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add the column `bytes`: the concatenated bytes of the tokens in `ids` (null for null)."""
    lines = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {rank: token for token, rank in parse_ranks(lines).items()}
        tokens = pa.array([ranks.get(k) for k in range(max(ranks, default=-1) + 1)], pa.binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            # The taken tokens lie one after the other: a text's bytes end where its last token does.
            taken = tokens.take(ids.flatten())
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            _, offsets, data = taken.buffers()
            offsets = np.frombuffer(offsets, np.int32)[taken.offset:][ends] if len(taken) else np.zeros(len(ends), np.int32)
            joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), data or pa.py_buffer(b"")])
            yield batch.append_column("bytes", pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.binary())))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("bytes", BinaryType())]))
