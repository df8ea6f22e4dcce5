"""A Merkle tree over a table of documents, so that any one of them can be checked against a single digest.

Each document is a leaf. The leaves of a source stand in order of doc_id, and
every 16 neighbours give the digest of their parent, up to one digest for the
source; the sources' digests give the root in the same way.

A leaf's place is not found by sorting. Each source has a bitmap of its ids,
kept as the 64-bit words that hold any, and directories of running counts over
them: an id's place is the count before its word plus the bits below its own.
Nodes then meet in arrays of 16 slots keyed by place. No step holds more than a
directory of 32,768 words or an array of 16 nodes, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trama.llm.arrow_text import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes below one parent, as a power of two.
FAN_BITS = 4
#: Words or directories below one directory, as a power of two; LEVELS of them cover all 58 bits of a word's number.
DIRECTORY_BITS, LEVELS = 15, 3
#: The word of rows without an id, before all others.
NO_ID = -(1 << 57) - 1
DIGITS = 64


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row's values, each written as its length in bytes, a colon and its text, or "-" if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's number in the given order, from 0; ranges of rows are sorted and counted apart."""
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "ranges")
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    # One row for each range: as many as shuffle partitions at most.
    first = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("first"))
    return ranges.join(F.broadcast(first), "range").withColumn(
        "number", F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("range", "first", "at")


def counted_before(words: DataFrame) -> DataFrame:
    """For each word of a tree, the rows in the words before it and in the whole tree."""
    levels = [words.select("tree", "word", "n")]
    for _ in range(LEVELS):
        levels.append(levels[-1].groupBy("tree", F.shiftright("word", DIRECTORY_BITS).alias("word")).agg(F.sum("n").alias("n")))
    top = Window.partitionBy("tree")
    counts = levels.pop().select("tree", "word", F.sum("n").over(top).alias("size"),
                                 (F.sum("n").over(top.orderBy("word")) - F.col("n")).alias("before"))
    while levels:
        within = Window.partitionBy("tree", "directory").orderBy("word")
        counts = (levels.pop().withColumn("directory", F.shiftright("word", DIRECTORY_BITS))
                  .withColumn("before", F.sum("n").over(within) - F.col("n"))
                  .join(counts.select("tree", F.col("word").alias("directory"), "size", F.col("before").alias("more")), ["tree", "directory"])
                  .select("tree", "word", "size", (F.col("before") + F.col("more")).alias("before")))
    return counts


def placed(leaves: DataFrame) -> DataFrame:
    """Add to each leaf its place in its tree and the tree's size.

    leaves: tree, doc_id, digest, row (different for each leaf) and others.
    """
    keyed = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)))
    bit, below = (F.expr(f"shiftleft({x}L, int(coalesce(doc_id, 0L) & 63))") for x in (1, -1))
    words = stored(keyed.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")), "words")
    words = words.join(counted_before(words), ["tree", "word"])
    ranked = keyed.join(words, ["tree", "word"]).withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(below))))
    # A word whose ids repeat, or are missing, has more rows than bits: these rows are sorted.
    several = F.col("n") > F.bit_count("bits")
    if not words.where(several).isEmpty():
        crowd = numbered(ranked.where(several), "tree", "word", "doc_id", "digest", "row")
        first = crowd.groupBy("tree", "word").agg(F.min("number").alias("least"))
        crowd = crowd.join(first, ["tree", "word"]).withColumn("place", F.col("before") + F.col("number") - F.col("least"))
        ranked = ranked.where(~several).unionByName(crowd.select(*ranked.columns))
    return ranked.select(*leaves.columns, "place", "size")


def reduced(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees to one node each; returns the runs of 16 nodes by level, and the top nodes.

    nodes: tree, place, size (nodes in the tree), digest and leaf (any
    struct). Tops: tree, level (0: the tree has one node only) and digest.
    """
    runs: list[DataFrame] = []
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("level"), "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slot = F.struct(F.col("place").bitwiseAND((1 << FAN_BITS) - 1).alias("slot"), *[c for c in ("digest", "leaf") if c in nodes.columns])
        gathered = (nodes.where("size > 1")
                    .groupBy("tree", F.shiftright("place", FAN_BITS).alias("place"), F.shiftright(F.col("size") + (1 << FAN_BITS) - 1, FAN_BITS).alias("size"))
                    .agg(F.array_sort(F.collect_list(slot)).alias("slots")))
        runs.append(stored(gathered.withColumn("digests", F.array_join("slots.digest", "")), "runs"))
        nodes = runs[-1].select("tree", "place", "size", digest(F.col("digests")).alias("digest"))
        tops = tops.union(nodes.where("size = 1").select("tree", F.lit(len(runs)), "digest"))
        most = (most + (1 << FAN_BITS) - 1) >> FAN_BITS
    return runs, tops


def with_proofs(runs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the proofs of top nodes down to the nodes of the lowest level.

    tops: tree, level, proof and others, which each node below gets too. A
    proof lists, from the node's own level up, the digests before and after it.
    """
    given = [c for c in tops.columns if c not in ("tree", "level", "proof")]
    above = None
    for level in range(len(runs), 0, -1):
        here = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "proof", *given)
        above = here if above is None else here.unionByName(above.select(*here.columns))
        at = F.col("x.slot") * DIGITS
        beside = F.struct(F.substring("digests", F.lit(1), at.cast("int")).alias("before"),
                          F.substring("digests", (at + DIGITS + 1).cast("int"), F.lit(1 << 30)).alias("after"))
        above = (runs[level - 1].join(above, ["tree", "place"]).withColumn("x", F.explode("slots"))
                 .select("tree", (F.shiftleft("place", FAN_BITS) + F.col("x.slot")).alias("place"), "x",
                         F.concat(F.array(beside), "proof").alias("proof"), *given))
    return above


def prove(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Return doc_id, leaf, subroot, root, proof and received for every row.

    leaf: the row's digest; subroot: its source's; root: that of the whole
    table. proof: an array of (before, after), the digests beside the row's
    node at each level up to the root; see folded(). received: a digest to be
    checked instead of the row's own, say of a copy that came from elsewhere;
    without it, the leaf.

    Sources stand in the order of their bytes, a null one first; rows without
    doc_id stand before others; rows that share one are ordered by digest, and
    equal rows are leaves of their own. Null values and empty texts have
    digests that differ. Other columns are ignored; an empty table gives none.
    """
    own = leaf_digest(*FIELDS)
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        own.alias("digest"), (own if received is None else received).alias("received"), F.monotonically_increasing_id().alias("row")), "leaves")
    nodes = stored(placed(leaves).select("tree", "place", "size", "digest", F.struct("doc_id", "received").alias("leaf")), "places")
    runs, tops = reduced(nodes)
    tops = stored(tops, "tops")
    sources = numbered(tops, "tree").select(F.lit("").alias("tree"), F.col("number").alias("place"), "digest", F.struct(
        F.col("tree").alias("source"), "level").alias("leaf"))
    sources = stored(sources.join(F.broadcast(sources.agg(F.count("*").alias("size")))), "sources")
    root_runs, root = reduced(sources)
    root = root.select("tree", "level", F.array().cast("array<struct<before:string,after:string>>").alias("proof"), F.col("digest").alias("root"))
    if root_runs:
        sources = with_proofs(root_runs, root).select("x.*", "proof", "root")
    else:
        sources = sources.join(root.drop("level"), "tree")
    sources = stored(sources.select(F.col("leaf.source").alias("tree"), "leaf.level", F.col("digest").alias("subroot"), "root", "proof"), "subroots")
    columns = ["leaf.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "leaf.received"]
    lone = nodes.where("size = 1").join(sources.where("level = 0"), "tree").select(*columns)
    return lone.union(with_proofs(runs, sources).select("x.*", "proof", "subroot", "root").select(*columns)) if runs else lone


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the digests of its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), "")
