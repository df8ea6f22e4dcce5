"""Quality rules: text statistics, and lines that too many documents of a host share.

Each normalised line is hashed; a line that stands in many different texts of
one host is a menu, banner or footer. Such lines count as removed everywhere
but in the first document that has them, and a document that little is left of
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import (LOWER_VALUES, SpanHashes, TextSlice, find_words, mix, per_text, signed, stored,
                                  text_slices)

#: A line that stands in more different texts of a host than this is common, however large the host is.
MOST_TEXTS = 10
#: A document with a smaller share of its words left is depleted.
LEAST_LEFT = 0.3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once?"""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(part: TextSlice) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The statistics of each text, and the hash and word count of each of its lines that has a word."""
    data, bounds = part.data, part.bounds
    texts = len(bounds) - 1
    words = find_words(data, bounds)
    exact = SpanHashes(data)
    keys = exact.of(words.starts, words.ends)
    n_words = np.bincount(words.row, minlength=texts)
    # Windows of three words that lie in one text.
    window = np.flatnonzero(words.row[2:] == words.row[:-2]) if len(keys) > 2 else np.zeros(0, np.int64)
    own = mix(words.row[window].astype(np.uint64) + np.uint64(1))
    again = window[repeated(mix(mix(mix(own ^ keys[window]) ^ keys[window + 1]) ^ keys[window + 2]))]
    covered = np.zeros(len(keys), bool)
    for k in range(3):
        covered[again + k] = True
    # Lines end at line feeds and at the ends of texts.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    starts, ends = cuts[:-1], cuts[1:]
    ends = ends - (data[ends - 1] == 10)
    line = np.searchsorted(starts, words.starts, "right") - 1
    in_line = np.bincount(line, minlength=len(starts))
    full = np.flatnonzero(in_line)
    starts, ends, in_line = starts[full], ends[full], in_line[full]
    row = np.searchsorted(bounds, starts, "right") - 1
    distinct = np.unique(mix(row.astype(np.uint64) + np.uint64(1)) ^ exact.of(starts, ends), return_index=True)[1]
    # For other documents, lines are equal without regard to A-Z or a-z and white space.
    place = np.concatenate([[0], np.cumsum(words.inside)])
    loose = SpanHashes(data[words.inside], LOWER_VALUES).of(place[starts], place[ends])
    lines = pa.StructArray.from_arrays([pa.array(signed(loose)), pa.array(in_line.astype(np.int64))], ["line", "words"])
    offsets = np.searchsorted(row, np.arange(texts + 1)).astype(np.int32)
    return {
        "n_words": n_words,
        "word_chars": per_text(words.inside & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(row, minlength=texts) - np.bincount(row[distinct], minlength=texts),
        "n_repeat_words": np.bincount(words.row[covered], minlength=texts),
    }, pa.ListArray.from_arrays(pa.array(offsets), lines)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            metrics, lines = measure(part)
            keep = [part.rows[c] for c in ("doc_id", "host", "text_hash")]
            yield pa.record_batch([*keep, *(pa.array(metrics[m].astype(np.int64)) for m in METRICS), lines],
                                  ["doc_id", "host", "text_hash", *METRICS, "lines"])


def judge(docs: DataFrame, most_texts: int = MOST_TEXTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Return doc_id, text_hash, the statistics, base_failed, removed_words and kept for each row.

    docs: doc_id, text and source (the host). A null text has no words and
    fails; a null source is a host of its own. Exact copies and repeated rows
    count as one text towards the limit. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                       "text", F.xxhash64("text").alias("text_hash"))
    kinds = ", ".join(f"{m} long" for m in METRICS)
    rows = stored(rows.mapInArrow(_measured, f"doc_id long, host string, text_hash long, {kinds}, "
                                             "lines array<struct<line: long, words: long>>"), "line-hashes")
    lines = rows.select("doc_id", "host", "text_hash", F.posexplode("lines").alias("at", "x")).select("*", "x.*").drop("x")
    # First by text, so that neither copies nor a common line meet in one task.
    common = (lines.groupBy("host", "line", "text_hash").agg(F.min("doc_id").alias("first"))
              .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("first").alias("first"))
              .where(F.col("n") > most_texts).select("host", "line", "first"))
    removed = (lines.join(common, ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first")))
               .groupBy("doc_id", "text_hash", "at").agg(F.first("words").alias("words"))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
               .agg(F.sum("words").alias("removed_words")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (rows.drop("lines", "host")
            .join(removed, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .select("doc_id", "text_hash", *METRICS, base_failed.alias("base_failed"), "removed_words",
                    (~base_failed & (left >= least_left * F.col("n_words"))).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep, with all their columns."""
    rejected = judge(docs).where("not kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = (F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id"))
            & (F.xxhash64("row.text") == F.col("text_hash")))
    return rows.join(rejected, same, "left_anti").select("row.*")
