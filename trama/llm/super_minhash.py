"""Near-duplicate texts by SuperMinHash: components of texts whose sets of three-word shingles are 85 % alike.

Where MinHash draws all positions of a signature anew for each shingle, here a
shingle visits the positions in an order of its own, and its value at the
k-th is k plus a random fraction. So each step fills positions that
no shingle has reached, and a text is done when all are filled: a long text
needs a few values for each position instead of one for each shingle and
position, and the spread of matches between two texts is lower.

Bands of the signatures bring texts together. Those that bands join, directly
or through others, are then compared on their whole shingle sets, and links
that hold are united. Of a group that is alike, one pass over its texts
suffices; only texts outside the largest united part need passes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import LOWER_VALUES, SpanHashes, find_words, mix, signed, stored, text_slices
from trama.operators.graph_algorithms import connected_components

WORDS = 3
#: Two texts are linked if 100 times what they share is at least so many times what they hold together.
PERCENT = 85
#: A pair at 85 % shares none of the bands in about one of a million cases. POSITIONS is a prime that holds all bands.
ROWS, BANDS, POSITIONS = 8, 42, 337
#: The random part of a value; the step stands above it.
FRACTION = np.uint64(54)
#: A task compares about so many texts and shingles at once; larger groups are compared part by part.
PART_TEXTS, PART_SHINGLES = 4000, 2_000_000
#: Texts of clusters are noted in up to so many rows of 64 bits, by which most others are passed over where they are read.
BIT_ROWS = 1 << 18


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin and end.

    A text of one or two words has one shingle, one without words none.
    """
    words = find_words(data, bounds)
    keys = SpanHashes(data, LOWER_VALUES).of(words.starts, words.ends)
    count = np.bincount(words.row, minlength=len(bounds) - 1)
    last = np.cumsum(count)[words.row]
    size = np.minimum(count, WORDS)[words.row]
    at = np.flatnonzero(np.arange(len(keys)) + size <= last)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        held = k < size[at]
        hashes[held] = mix(hashes[held] * np.uint64(3) + keys[at[held] + k])
    row = words.row[at]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The signature of each text; all texts have a shingle."""
    texts = len(ends) - 1
    row = np.repeat(np.arange(texts), np.diff(ends))
    drawn = mix(hashes)
    position = (drawn % np.uint64(POSITIONS)).astype(np.int64)
    stride = (drawn // np.uint64(POSITIONS) % np.uint64(POSITIONS - 1)).astype(np.int64) + 1
    empty = np.iinfo(np.uint64).max
    found = np.full(texts * POSITIONS, empty, np.uint64)
    left = np.full(texts, POSITIONS)
    for step in range(POSITIONS):
        at = row * POSITIONS + position
        free = np.flatnonzero(found[at] == empty)
        value = (mix(hashes[free] + np.uint64(step + 1)) >> np.uint64(10)) | (np.uint64(step) << FRACTION)
        np.minimum.at(found, at[free], value)
        left -= np.bincount(np.unique(at[free]) // POSITIONS, minlength=texts)
        if not left.any():
            break
        if step % 4 == 3:
            open_ = left[row] > 0
            hashes, row, position, stride = hashes[open_], row[open_], position[open_], stride[open_]
        position = (position + stride) % POSITIONS
    return found.reshape(texts, POSITIONS)


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles, a hash of their set and the band keys of each text; texts without words have no keys."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch):
            hashes, ends = shingles(data, bounds)
            size = np.diff(ends)
            full = np.flatnonzero(size)
            whole = np.zeros(len(size), np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                whole[full] = mix(np.add.reduceat(mix(hashes), ends[:-1][full]) ^ size[full].astype(np.uint64))
                found = signatures(hashes, np.append(ends[:-1][full], ends[-1]))
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(3) + found[:, k * BANDS:(k + 1) * BANDS])
                keys = mix(keys ^ np.arange(BANDS, dtype=np.uint64))
            offsets = np.concatenate([[0], np.cumsum(size > 0)]).astype(np.int32) * BANDS
            yield pa.record_batch([rows["doc_id"], rows["doc"], pa.array(size.astype(np.int64)), pa.array(signed(whole)),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(keys.ravel())))],
                                  ["doc_id", "doc", "n_shingles", "shingle_set", "keys"])


def united(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, the first of those that links join it to, directly or through others."""
    size = np.diff(ends)
    column = np.unique(hashes, return_inverse=True)[1]
    held = np.zeros(column.max() + 1, bool)
    group = np.arange(len(size))
    waiting = np.ones(len(size), bool)
    while True:
        # Texts that weren't compared with all others must be of one group, or their links aren't known.
        groups, n = np.unique(group[waiting], return_counts=True)
        if len(groups) < 2 and not waiting.all():
            return group
        outside = np.flatnonzero(waiting & (group != groups[n.argmax()])) if n.max() > 1 else np.flatnonzero(waiting)
        text = outside[0]
        waiting[text] = False
        own = column[ends[text]:ends[text + 1]]
        held[own] = True
        both = np.add.reduceat(held[column], ends[:-1], dtype=np.int64)
        held[own] = False
        linked = np.unique(group[100 * both >= PERCENT * (size + size[text] - both)])
        group[np.isin(group, linked)] = linked[0]


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the texts of each part of a cluster; a part's rows follow each other."""
    def result(rows: pa.Table) -> pa.RecordBatch:
        # Slices keep the arrays that take several values for each byte of text small.
        found = [shingles(s.data, s.bounds) for s in text_slices(rows.combine_chunks().to_batches()[0])]
        size = np.concatenate([np.diff(ends) for _, ends in found])
        group = united(np.concatenate([hashes for hashes, _ in found]), np.append(0, np.cumsum(size)))
        doc = rows["doc"].to_numpy()
        at = np.flatnonzero(group != np.arange(len(group)))
        return pa.record_batch([pa.array(doc[at]), pa.array(doc[group[at]])], ["doc", "other"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        names = np.stack([batch[c].to_numpy() for c in ("cluster", "low", "high")], 1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and tuple(names[a]) != last:
                yield result(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(names[a])
    if held:
        yield result(pa.Table.from_batches(held))


def clustered(sets: DataFrame) -> DataFrame:
    """The texts that bands join to others, as (doc, cluster, n_shingles); sets: doc, n_shingles and keys."""
    keys = stored(sets.select("doc", F.explode("keys").alias("key")), "bands")
    first = keys.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = keys.join(first, "key").where("doc != first").select("doc", "first").distinct()
    clusters = connected_components(near, "doc", "first").toDF("doc", "cluster")
    return stored(clusters.join(sets.select("doc", "n_shingles"), "doc"), "clusters")


def probably_in(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """All texts of clusters and a few others, found without moving any text.

    However many texts clusters hold, the bits that every task gets stay small; if most are set, more of the others pass.
    """
    row, bit = F.pmod("doc", F.lit(BIT_ROWS)), F.expr("shiftleft(1L, cast(shiftrightunsigned(doc, 58) AS int))")
    noted = clusters.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    return texts.join(F.broadcast(noted), (row == F.col("row")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def links(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (doc, other) that join the texts of clusters as all pairs that are alike do; texts: doc_id, doc and text."""
    parts = clusters.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).alias("parts"))
    # Each two parts meet in a task, and so do the texts of either.
    part, other = F.pmod(F.xxhash64("doc"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (clusters.join(parts, "cluster").select("doc", "cluster", "parts", part.alias("part"), other.alias("other"))
             .where("part != other OR parts = 1").select("doc", "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.join(texts.dropDuplicates(["doc"]), "doc").repartition(count, "cluster", "low", "high")
            .sortWithinPartitions("cluster", "low", "high").select("doc", "cluster", "low", "high", "text")
            .mapInArrow(compared, "doc long, other long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id of every row.

    component_id: the least doc_id of the texts that links join, directly or
    through others; copies are linked too. Letters A-Z count as a-z. A text
    of one or two words has one shingle. Texts without a word (null, empty)
    have none and stay alone, as do rows without doc_id for others: they never
    name a component. Repeated rows share one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    rows = stored(texts.mapInArrow(sketches, "doc_id long, doc long, n_shingles long, shingle_set long, keys array<long>"), "sketches")
    full = rows.where("n_shingles > 0")
    sets = stored(full.groupBy("shingle_set", "n_shingles").agg(F.min("doc_id").alias("least"), F.min_by(F.struct("doc", "keys"), "doc").alias("x"))
                  .select("shingle_set", "n_shingles", "least", "x.*"), "sets")
    clusters = clustered(sets)
    found = stored(links(probably_in(texts, clusters), clusters), "links")
    sets = sets.drop("keys").join(connected_components(found, "doc", "other").toDF("doc", "component"), "doc", "left")
    sets = sets.withColumn("component", F.coalesce("component", "doc"))
    names = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    sets = sets.join(names, "component").select("shingle_set", "n_shingles", "component_id")
    return rows.join(sets, ["shingle_set", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
