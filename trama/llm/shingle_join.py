"""Near-duplicate texts: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A forest of prefix trees finds candidates. Each text has one label of MinHash
values in every tree, and texts meet where their labels begin alike. Where a
crowd shares a beginning, longer ones have to match, as far as the recall
allows. Texts that meet are linked if their signatures look similar, so pages
of one template don't draw each other in. Links join texts into clusters.

All texts of a cluster are then compared with each other exactly, in blocks: a
large cluster is spread over many tasks, and each task gives back the number
of links of its texts, not the pairs. Links join texts into classes; equal sets
are one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import SpanHashes, find_words, mix, signed, stored, text_slices
from trama.operators.graph_algorithms import connected_components

WORDS, THRESHOLD = 5, 0.8
#: Every text has a label of LENGTH MinHash values, a byte each, in every tree; the labels are its signature.
TREES, LENGTH = 30, 8
#: Texts meet if labels share their first SHORTEST values. If more than CROWD texts share them, they have to share more,
#: up to the whole label. A pair at the threshold meets nowhere in 7 of a million cases, or in 4 of a thousand if it is
#: in a crowd in every tree.
SHORTEST, CROWD = 5, 500
#: Texts that meet are linked if this share of their signatures is equal: all but 1 in 10,000 pairs at the threshold.
LEAST_EQUAL = 0.7
#: A block of a cluster holds about so many texts and shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 1_000_000
#: Shingles that are counted at once for all pairs of two blocks.
COLUMNS = 4096
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**63, TREES * LENGTH, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 2**64, TREES * LENGTH, np.uint64)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in order, and where each text's begin and end.

    A text of fewer than five words has one shingle of all its words, an empty one none.
    """
    words = find_words(data, bounds)
    keys = SpanHashes(data).of(words.starts, words.ends)
    count = np.bincount(words.row, minlength=len(bounds) - 1)
    first = np.cumsum(count) - count
    size = np.minimum(count, WORDS)[words.row]
    at = np.flatnonzero(np.arange(len(keys)) + size <= (first + count)[words.row])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        there = k < size[at]
        hashes[there] = mix(hashes[there] ^ keys[at[there] + k])
    row = words.row[at]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


SKETCH = "doc_id long, doc long, shingle_set long, size long, labels array<long>"


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each text's shingle set, its size and its labels; texts without words are left out."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch):
            hashes, ends = shingles(data, bounds)
            full = np.flatnonzero(np.diff(ends))
            if not len(full):
                continue
            first, size = ends[:-1][full], np.diff(ends)[full]
            labels = np.zeros((len(full), TREES), np.uint64)
            for n in range(TREES * LENGTH):
                least = np.minimum.reduceat(hashes * _FACTORS[n] + _TERMS[n], first)
                labels[:, n // LENGTH] = labels[:, n // LENGTH] << np.uint64(8) | mix(least) >> np.uint64(56)
            whole = mix(np.add.reduceat(mix(hashes), first) ^ size.astype(np.uint64))
            offsets = pa.array(np.arange(len(full) + 1, dtype=np.int32) * TREES)
            yield pa.record_batch([rows["doc_id"].take(pa.array(full)), rows["doc"].take(pa.array(full)),
                                   pa.array(signed(whole)), pa.array(size.astype(np.int64)),
                                   pa.ListArray.from_arrays(offsets, pa.array(signed(labels.ravel())))],
                                  ["doc_id", "doc", "shingle_set", "size", "labels"])


def similar_texts(rows: pa.RecordBatch) -> np.ndarray:
    """Which texts are similar, as a matrix."""
    _, data, bounds = next(text_slices(rows, most=1 << 62))
    hashes, ends = shingles(data, bounds)
    size = np.diff(ends)
    row = np.repeat(np.arange(len(size)), size)
    _, column, often = np.unique(hashes, return_inverse=True, return_counts=True)
    # Shingles of a single text are in no intersection.
    shared = often > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(size), len(size)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(size), int(column[b - 1]) - start + 1), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        both += held @ held.T
    both = both.astype(np.float64)
    return both / np.maximum(size[:, None] + size - both, 1) >= THRESHOLD


def signatures(labels: pa.Array) -> np.ndarray:
    """The MinHash values of each text, a byte each."""
    return labels.flatten().to_numpy().view(np.uint8).reshape(len(labels), TREES * LENGTH)


def similar_signatures(rows: pa.RecordBatch) -> np.ndarray:
    """Which signatures are similar, as a matrix."""
    equal = np.zeros((len(rows), len(rows)), np.uint8)
    for value in np.ascontiguousarray(signatures(rows["labels"]).T):
        equal += value[:, None] == value
    return equal >= LEAST_EQUAL * TREES * LENGTH


def similar_to_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the signatures of each row's two texts are similar."""
    for batch in batches:
        equal = (signatures(batch["labels"]) == signatures(batch["head_labels"])).mean(1)
        yield pa.record_batch([batch["doc"], batch["head"], pa.array(equal >= LEAST_EQUAL)], ["doc", "head", "similar"])


def compare(members: DataFrame, contents: DataFrame, similar: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Compare all members of each cluster by their contents, in blocks.

    members: doc, cluster and size (in shingles) of what is compared. Gives
    (doc, other, n) for each text of a pair of blocks that has links there:
    their number, and the least text that they lead to, directly or through
    others.
    """
    def result(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        doc, part, low, high = (rows[c].to_numpy() for c in ("doc", "part", "low", "high"))
        found = similar(rows)
        np.fill_diagonal(found, False)
        if low[0] != high[0]:  # pairs within a block are counted where it meets itself
            found &= part[:, None] != part
        n = found.sum(1)
        least, before = doc, None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(least, np.where(found, least, np.iinfo(np.int64).max).min(1))
        at = np.flatnonzero(n)
        return pa.record_batch([pa.array(doc[at]), pa.array(least[at]), pa.array(n[at].astype(np.int64))], ["doc", "other", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            names = np.stack([batch[c].to_numpy() for c in ("cluster", "low", "high")], 1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and tuple(names[a]) != last:
                    yield result(held)
                    held = []
                held.append(batch.slice(a, b - a))
                last = tuple(names[a])
        if held:
            yield result(held)

    parts = members.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS),
                                                      F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    blocks = (members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("doc"), "parts"))
              .select("doc", "cluster", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
              .select("doc", "cluster", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    count = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.join(contents, "doc").repartition(count, "cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
            .mapInArrow(run, "doc long, other long, n long"))


def placed(rows: DataFrame) -> DataFrame:
    """Add the place where a label's first `length` values lead, its least text (head), its n of texts and their digest."""
    start = F.expr(f"shiftrightunsigned(label, 8 * ({LENGTH} - length))")
    rows = rows.withColumn("place", F.xxhash64("tree", "length", start))
    return rows.join(rows.groupBy("place").agg(F.min("doc").alias("head"), F.count("*").alias("n"),
                                               F.bit_xor(F.xxhash64("doc")).alias("texts")), "place")


def meetings(sets: DataFrame) -> DataFrame:
    """The places of the forest where texts meet, as (doc, place, head, n, texts); in each tree a text is at one at most."""
    labels = stored(sets.select("doc", F.posexplode("labels").alias("tree", "label")), "labels")
    short = stored(placed(labels.withColumn("length", F.lit(SHORTEST))).where("n > 1"), "first-places")
    lengths = F.explode(F.sequence(F.lit(SHORTEST + 1), F.lit(LENGTH))).alias("length")
    longer = placed(short.where(F.col("n") > CROWD).select("doc", "tree", "label", lengths))
    place = ["place", "head", "n", "texts"]
    chosen = (longer.where((F.col("n") <= CROWD) | (F.col("length") == LENGTH))
              .groupBy("doc", "tree").agg(F.min_by(F.struct(*place), "length").alias("at")).select("doc", "at.*").where("n > 1"))
    return stored(short.where(F.col("n") <= CROWD).select("doc", *place).union(chosen), "places")


def clusters(sets: DataFrame) -> DataFrame:
    """Texts that similar signatures link with others, directly or through others, as (doc, cluster)."""
    met = meetings(sets)
    labels = sets.select("doc", "labels")
    heads = labels.toDF("head", "head_labels")
    checked = stored(met.where("doc != head").select("doc", "head").distinct().join(labels, "doc").join(heads, "head")
                     .mapInArrow(similar_to_head, "doc long, head long, similar boolean"), "heads")
    # A text unlike its place's head may be like others there. Places where the same texts meet are compared once.
    mixed = (met.where("n > 2").join(checked.where("not similar"), ["doc", "head"])
             .groupBy("texts", "n").agg(F.min("place").alias("place")))
    members = met.join(mixed, "place", "left_semi").select("doc", F.col("place").alias("cluster"), F.lit(1).alias("size"))
    links = stored(checked.where("similar").select("doc", F.col("head").alias("other"))
                   .union(compare(members, labels, similar_signatures).select("doc", "other")), "similar-signatures")
    return connected_components(links, "doc", "other").select(F.col("node").alias("doc"), F.col("component").alias("cluster"))


def find_links(texts: DataFrame, sketched: DataFrame) -> DataFrame:
    """Links between texts of different shingle sets, as (doc, other, n).

    The n of a doc's rows add up to the number of texts similar to it; the
    pairs of doc and other join the same texts as all links do.
    """
    sets = stored(sketched.groupBy("shingle_set").agg(F.min_by(F.struct("doc", "size", "labels"), "doc").alias("x")).select("x.*"), "sets")
    members = stored(clusters(sets).join(sets.select("doc", "size"), "doc"), "clusters")
    needed = texts.join(members.select("doc"), "doc", "left_semi").dropDuplicates(["doc"])
    return compare(members, needed, similar_texts)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, doc, class_id and n_links of every row.

    class_id: the least doc_id of the texts that links join, directly or
    through others; copies share a class. n_links: the texts similar to this
    one, counting equal shingle sets once. Texts without a word (null,
    empty) are alone. Repeated rows share a class. doc identifies doc_id and
    text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    sketched = stored(texts.mapInArrow(sketches, SKETCH), "sketches")
    links = stored(find_links(texts.select("doc", "text"), sketched), "links")
    counts = links.groupBy("doc").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links, "doc", "other").withColumnRenamed("node", "doc").join(counts, "doc", "left")
    sets = sketched.groupBy("shingle_set").agg(F.min("doc").alias("doc"), F.min("doc_id").alias("least"))
    # The text that stands for a set brings the class to the set.
    sets = sets.join(groups, "doc", "left").select("shingle_set", "least", "n_links", F.coalesce("component", "doc").alias("component"))
    names = sets.groupBy("component").agg(F.min("least").alias("class_id"))
    sets = sets.join(names, "component").select("shingle_set", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    classes = sketched.select("doc", "shingle_set").distinct().join(sets, "shingle_set").drop("shingle_set")
    return (texts.select("doc_id", "doc").join(classes, "doc", "left")
            .select("doc_id", "doc", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of docs without near duplicates: of each class the document of least doc_id stays, once."""
    classes = near_duplicates(docs)
    extra = classes.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc").distinct()
    rows = docs.select(F.struct("*").alias("row")).withColumn("doc", F.xxhash64("row.doc_id", "row.text"))
    return rows.join(extra, "doc", "left_anti").dropDuplicates(["doc"]).select("row.*")
