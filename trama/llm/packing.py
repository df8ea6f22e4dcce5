"""Pack tokenized documents into as few fixed-length training sequences as possible.

Bulk-synchronous best-fit: the longest pieces go first, each into the
sequence with the smallest gap that still takes it. Lengths and gaps are
integers up to the capacity, so the two range-sorted lists are runs of equal
sizes: a sweep matches a whole run of pieces with the next larger run of gaps,
ranks within the runs say which piece gets which gap, the gaps shrink, and the
next sweep follows. Only the counts per length (at most one for each possible
length) leave the executors; the pieces are ranked and placed by Spark.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trama.llm.arrow_text import stored, text_slices

CAPACITY = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How the tokenizer splits lower-case text before it merges.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\p{L}\p{N}]+")
#: Characters that Python takes for white space and the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHED_WORDS = 400_000
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder(dict):
    """Maps white-space-free text to its ids (unsigned 32-bit, little-endian), encoding each distinct word once.

    For tokenizers that lower-case, drop white space and merge within words.
    The memory is bounded: a full cache starts anew.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.model = Tokenizer.from_str(definition).model
        # The merges are over a printable character for each byte.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in printable)
        self.alphabet = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        assert set(self.alphabet.values()) == set(pre_tokenizers.ByteLevel.alphabet())
        self.words: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        self[text] = ids = b"".join(map(self.word, SPLIT.findall(lower)))
        return ids

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            symbols = word if word.isascii() else word.encode()
            if isinstance(symbols, bytes) or not word.isprintable():
                symbols = word.encode().decode("latin-1").translate(self.alphabet)
            self.words[word] = ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self.__missing__(text)
        return b"".join(map(self.__getitem__, text.split()))


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize each text, end it with END_ID and cut what is longer than a sequence."""
    width = 4 * capacity
    end = array("I", [END_ID]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition)
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(definition))
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                out = []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    for k in range(0, len(ids), width):
                        part = ids[k:k + width]
                        out.append((doc_id, k // width, k // 4, len(part) // 4, zlib.crc32(part), part))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([array("I", row[5]).tolist() for row in out], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", ids array<int>" * keep_ids)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match runs of equal lengths with runs of equal gaps, longest first.

    counts: pieces of each length. Returns (length, first rank, last rank,
    first sequence, offset): the pieces of that length with these ranks go to
    as many consecutive sequences, at that offset. The work depends on the
    number of different sizes, not on the number of pieces.
    """
    placed, order, gaps, sequences = [], [], {}, 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            successor = bisect_left(order, length)
            if successor == len(order):
                new = -(-(counts[length] - rank) // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = order[successor]
            first, free = gaps[gap].pop()
            if not gaps[gap]:
                order.pop(successor)
            taken = min(free, counts[length] - rank)
            placed.append((length, rank, rank + taken - 1, first, capacity - gap))
            leave(gap, first + taken, free - taken)
            leave(gap - length, first, taken)
            rank += taken
    return placed


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place every document's pieces into sequences of at most `capacity` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset
    (and ids, if kept). A null or empty text is one piece holding the end id.
    Repeated rows are packed as often as they occur; rows without doc_id keep
    a null one. Other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, Path(tokenizer_file).read_text(), capacity, keep_ids), "pieces")
    # A length that many pieces share is ranked in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").count()
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within))
              .join(counts, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("earlier") - 1))
    runs = spark.createDataFrame(best_fit_runs(lengths, capacity),
                                 "run_length long, first long, last long, sequence long, offset long")
    # The runs are bounded by the number of different sizes.
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                         & F.col("rank").between(F.col("first"), F.col("last")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
                         *["ids"] * keep_ids)
