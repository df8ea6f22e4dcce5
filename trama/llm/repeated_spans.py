"""Find and remove byte strings of 200 or more that occur more than once in a corpus.

Sorting every suffix of a large corpus is needless: few bytes repeat. So each
window of 200 bytes names an anchor, the 50-byte string of lowest hash in it.
Equal windows have equal anchors, hence

1. consecutive windows with one anchor form a region, written as two hashes
   (anchor and content); a region whose content occurs twice repeats whole;
2. regions that share an anchor but not their content may repeat in part. Their
   bytes are dealt to shards by anchor, and a suffix array of each shard,
   refined by doubling (Larsson and Sadakane), shows which windows are equal:
   they have the same rank once 200 bytes are compared;
3. an anchor with very many regions is dealt to several shards, whose windows
   are merged by a shuffle on their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import SpanHashes, signed, stored, text_slices

LENGTH, ANCHOR = 200, 50
#: Regions of one anchor in a shard, and bytes that are sorted at once.
SHARD_REGIONS, SHARD_BYTES = 1000, 1 << 20
REGION = "doc long, start long, windows int, anchor long, content long"
PARTS = "doc long, start long, repeats array<struct<first: int, last: int>>, open array<struct<window: long, at: int>>"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Repeated rows are one document; rows that differ in doc_id or text are different ones."""
    return F.xxhash64(doc_id, text)


def lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The regions of each text: where they start, how many windows they hold, and their hashes."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch):
            if len(data) < LENGTH:
                continue
            hashes = SpanHashes(data)
            at = np.arange(len(data) - ANCHOR + 1)
            anchors = hashes.of(at, at + ANCHOR)
            bits = np.uint64(max(20, len(data).bit_length()))
            # The lowest hash and, among equals, the leftmost place.
            best = lowest((anchors >> bits << bits) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
            best = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            inside = np.zeros(len(data) + 1, np.int32)
            long = np.diff(bounds) >= LENGTH
            np.add.at(inside, bounds[:-1][long], 1)
            np.add.at(inside, bounds[1:][long] - LENGTH + 1, -1)
            windows = np.flatnonzero(np.cumsum(inside[:-1]))
            if not len(windows):
                continue
            place = best[windows]
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            count = np.diff(np.append(first, len(windows)))
            start = windows[first]
            row = np.searchsorted(bounds, start, "right") - 1
            yield pa.record_batch([rows["doc"].take(pa.array(row)), pa.array(start - bounds[row]),
                                   pa.array(count.astype(np.int32)), pa.array(signed(anchors[place[first]])),
                                   pa.array(signed(hashes.of(start, start + count + LENGTH - 1)))],
                                  ["doc", "start", "windows", "anchor", "content"])


def equal_windows(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next LENGTH bytes also stand elsewhere in data, and a rank that equal places share.

    left: how many bytes each place has before its region ends. Ranks by the
    first 8 bytes are refined to 16, 32, ... and LENGTH; places that are alone
    with their rank are settled and not sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:n + k]
    rank, depth, step = np.zeros(n, np.int64), 8, 0
    active = np.arange(n)
    while True:
        active = active[left[active] >= depth]
        if step:
            keys = (rank[active].astype(np.uint64) << np.uint64(32)) | rank[active + step].astype(np.uint64)
        else:
            keys = keys[active]
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(keys)))
        if step:  # a refined rank stays within its old one
            old = keys >> np.uint64(32)
            begin = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]])[:len(keys)])
            begin = np.repeat(begin, np.diff(np.append(begin, len(keys))))
            rank[active] = rank[active] + np.repeat(first, size) - begin
        else:
            rank[active] = np.repeat(first, size)
        active = active[np.repeat(size > 1, size)]
        if depth == LENGTH or not len(active):
            return active, rank
        step = min(depth, LENGTH - depth)
        depth += step


def compare(shard: pa.Table) -> pa.RecordBatch:
    """Which windows of a shard's single regions repeat; if its anchor has more shards, also its windows' hashes."""
    pieces = [np.frombuffer(x, np.uint8) for x in shard["bytes"].to_pylist()]
    data, sizes = np.concatenate(pieces), np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    region = np.repeat(np.arange(len(pieces)), sizes)
    found, rank = equal_windows(data, ends[region] - np.arange(len(data)))
    # A document's repeated row brings the same region again: that is no second place.
    same = np.concatenate([[False], rank[found][1:] == rank[found][:-1]]) if len(found) else np.zeros(0, bool)
    doc, start = shard["doc"].to_numpy(), shard["start"].to_numpy()
    place = doc[region[found]] + start[region[found]] + found - begins[region[found]]
    group = np.cumsum(~same) - 1
    differs = np.zeros(group[-1] + 1 if len(group) else 0, bool)
    differs[group[1:][same[1:] & (place[1:] != place[:-1])]] = True
    again = np.zeros(len(data), bool)
    again[found[differs[group]]] = True
    split = shard["shards"].to_numpy() > 1
    hashes = SpanHashes(data) if split.any() else None
    rows = []
    for k, (a, b) in enumerate(zip(begins, ends - LENGTH + 1, strict=True)):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], again[a:b].view(np.int8), [0]])))
        repeats = [{"first": int(x), "last": int(y) - 1} for x, y in zip(edge[::2], edge[1::2], strict=True)]
        at = np.arange(a, b) if split[k] else np.zeros(0, np.int64)
        rows.append((repeats, [{"window": int(h), "at": int(i - a)} for h, i in
                               zip(signed(hashes.of(at, at + LENGTH)), at, strict=True)] if split[k] else []))
    schema = pa.schema([("doc", pa.int64()), ("start", pa.int64()),
                        ("repeats", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                        ("open", pa.list_(pa.struct([("window", pa.int64()), ("at", pa.int32())])))])
    return pa.record_batch([pa.array(doc), pa.array(start), *(pa.array(c, schema.field(i + 2).type)
                            for i, c in enumerate(zip(*rows, strict=True)))], schema=schema)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the regions of whole anchors, SHARD_BYTES or more at a time. Rows come sorted by anchor and shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        keys = np.stack([table["anchor"].to_numpy(), table["shard"].to_numpy().astype(np.int64)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        size = np.cumsum(table["size"].to_numpy())
        done = 0
        for cut in cuts:
            if size[cut - 1] - (size[done - 1] if done else 0) >= SHARD_BYTES:
                yield compare(table.slice(done, cut - done))
                done = int(cut)
        held = table.slice(done).to_batches()
    if sum(map(len, held)):
        yield compare(pa.Table.from_batches(held))


def cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed regions of each text."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch):
            wanted = rows["wanted"]
            count = np.diff(wanted.offsets.to_numpy())
            row = np.repeat(np.arange(len(rows)), count)
            x = pa.RecordBatch.from_struct_array(wanted.flatten())
            begin = bounds[row] + x["start"].to_numpy()
            size = x["windows"].to_numpy() + LENGTH - 1
            raw = data.tobytes()
            yield pa.record_batch([x["anchor"], x["shard"], x["shards"], rows["doc"].take(pa.array(row)), x["start"],
                                   pa.array(size.astype(np.int64)),
                                   pa.array([raw[b:b + n] for b, n in zip(begin, size, strict=True)], pa.binary())],
                                  ["anchor", "shard", "shards", "doc", "start", "size", "bytes"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Return doc (see document_key) and spans: the repeated stretches of its text as [start, end) in bytes, unmerged."""
    texts = docs.select(document_key().alias("doc"), "text")
    found = stored(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(regions, REGION), "regions")
    place = F.struct("doc", "start")
    contents = found.groupBy("anchor", "content").agg(F.min(place).alias("low"), F.max(place).alias("high"),
                                                      F.first("windows").alias("windows"))
    contents = stored(contents.withColumn("twice", F.col("low") != F.col("high")), "contents")
    shared = contents.groupBy("anchor").agg(F.count("*").alias("members"), F.min("twice").alias("settled")) \
        .where("members > 1 and not settled")
    # Copies are compared once, but a content that occurs twice brings both places.
    partial = (contents.join(shared, "anchor")
               .withColumn("shards", F.ceil(F.col("members") / SHARD_REGIONS).cast("int"))
               .withColumn("shard", F.pmod(F.xxhash64("content"), F.col("shards")).cast("int"))
               .withColumn("place", F.explode(F.array_distinct(F.array("low", "high"))))
               .select("place.*", "windows", "anchor", "shard", "shards"))
    wanted = partial.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor", "shard", "shards")).alias("wanted"))
    pieces = texts.join(wanted, "doc").mapInArrow(
        cut_regions, "anchor long, shard int, shards int, doc long, start long, size long, bytes binary")
    compared = stored(pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                      .mapInArrow(shards, PARTS), "compared")
    in_shard = compared.select("doc", "start", F.explode("repeats").alias("x")).select(
        "doc", (F.col("start") + F.col("x.first")).alias("start"), (F.col("start") + F.col("x.last") + LENGTH).alias("end"))
    windows = compared.select("doc", "start", F.explode("open").alias("x")).select(
        "x.window", "doc", (F.col("start") + F.col("x.at")).alias("start"))
    across = windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    across = windows.join(across.select("window"), "window", "left_semi").select(
        "doc", "start", (F.col("start") + LENGTH).alias("end"))
    whole = found.join(contents.where("twice").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "doc", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    return (whole.unionByName(in_shard).unionByName(across)
            .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    stops = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the merged spans and the remaining bytes in place of spans."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for rows, data, bounds in text_slices(batch):
            raw = data.tobytes()
            removed = [merged(s) for s in rows["spans"].to_pylist()]
            kept = [_kept(raw[a:b], s) for a, b, s in zip(bounds, bounds[1:], removed)]
            yield pa.record_batch([rows["doc_id"], pa.array(np.diff(bounds)), pa.array(
                [[{"start": a, "end": b} for a, b in s] for s in removed], span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_bytes, removed (merged spans of repeated bytes) and kept (the other bytes) of every row.

    Every byte within a 200-byte string that also starts elsewhere, in the same
    or another document, is removed, its first occurrence too. A null text is
    empty. A repeated row is the same document again, not another occurrence.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", document_key().alias("doc"))
    return rows.join(repeated_spans(docs), "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """docs with the repeated bytes removed from text; other columns and all rows stay.

    A character that loses some of its bytes goes whole. A null text stays null.
    """
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = batch.column(len(names)).to_pylist()
            new = [_kept(t.encode(), merged(s)).decode(errors="ignore") if s else t for t, s in zip(texts, spans, strict=True)]
            yield pa.record_batch([pa.array(new, pa.string()) if k == at else batch.column(k) for k in range(len(names))], names)

    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc")).join(repeated_spans(docs), "doc", "left")
    return rows.select("row.*", F.col("spans").alias("_spans")).mapInArrow(cut, docs.schema)
