"""A trie of conversations: which of them begin with the same turns, and what packing shared beginnings once would save.

It is built as a burst trie. Conversations are sequences of turn digests. A
container holds all that begin alike, at first in their first turn. One with
more than LIMIT conversations bursts into containers for what follows their
common beginning, again and again. The containers, spread over tasks, are then
sorted and swept: neighbours share the nodes of their common beginning, so a
sweep keeps only one path open. The few nodes above containers are summed up
from these.

Equal conversations never burst a container; a sweep takes them one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import stored

#: A container with more conversations bursts, unless they are all equal.
LIMIT = 2000
#: Hex digits of a turn's digest.
DIGITS = 32
#: Ends the name of a container whose conversations end where the others were burst.
ENDED = "."
WORD = r"[^ \t\n\x0B\f\r]+"
SWEPT = ("head string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, words array<long>")


def sequences(turns: DataFrame) -> DataFrame:
    """Return conv_id and turns, an array of each turn's digest (key) and number of words.

    turns: conv_id, turn, role and text. Turns are ordered by number, null
    first, then by digest; repeated rows are turns of their own. A null role
    or text is empty. Rows without conv_id belong to no conversation. Other
    columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(ordered, lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))


def beginning(path: Column, turns: Column) -> Column:
    """The digests of a path's first turns."""
    return F.substring(path, F.lit(1), (turns * DIGITS).cast("int"))


def contained(conversations: DataFrame) -> DataFrame:
    """Deal conversations (conv_id, path, words) out to containers, named by their common beginning (head)."""
    def named(rows: DataFrame, depth: Column) -> DataFrame:
        whole = F.length("path") >= depth * DIGITS
        return rows.withColumn("head", F.when(whole, beginning(F.col("path"), depth)).otherwise(F.concat("path", F.lit(ENDED))))

    rest, done = stored(named(conversations, F.lit(1)), "containers"), []
    while True:
        sizes = rest.groupBy("head").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        # What the first and the last have in common, all have.
        shared = F.size(F.filter(F.sequence(F.lit(1), (F.length("low") / DIGITS).cast("int")), lambda k: beginning(F.col("low"), k) == beginning(F.col("high"), k)))
        large = stored(sizes.where((F.col("n") > LIMIT) & (F.col("low") != F.col("high"))).select("head", (shared + 1).alias("depth")), "bursts")
        done.append(rest.join(large, "head", "left_anti"))
        if large.isEmpty():
            break
        rest = stored(named(rest.join(large, "head"), F.col("depth")).select(*conversations.columns, "head"), "containers")
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole


class Node:
    """An open node of a sweep."""

    def __init__(self, parent: Node | None, depth: int, words: int):
        self.parent, self.depth, self.words = parent, depth, words
        self.least, self.convs, self.children, self.leaves, self.saved, self.ends, self.digest = None, 0, 0, 0, 0, 0, hashlib.sha256()

    def end(self, conv_id: int) -> None:
        """A conversation that ends here; they come in order."""
        self.digest.update(b"," * (self.ends > 0) + str(conv_id).encode())
        self.ends += 1
        self.least = conv_id if self.least is None else min(self.least, conv_id)

    def close(self) -> None:
        self.convs += self.ends
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words
        self.digest = self.digest.hexdigest()
        if above := self.parent:
            above.convs, above.leaves, above.saved, above.children = above.convs + self.convs, above.leaves + self.leaves, above.saved + self.saved, above.children + 1
            above.least = self.least if above.least is None else min(above.least, self.least)


def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose conversations come sorted by head, path and conv_id.

    A container's top node carries its head and the words of its turns; its parent lies above the container.
    """
    names = [c.split()[0] for c in SWEPT.split(", ")]
    kinds = [pa.string(), *[pa.int64()] * 7, pa.string(), pa.list_(pa.int64())]
    out: list[tuple] = []
    head = path = None
    nodes: list[Node] = []  # of this container
    way: list[Node] = []  # from its top to the last conversation's end
    before: list[int] = []

    def finish() -> None:
        while way:
            way.pop().close()
        for n in nodes:
            top = n.parent is None
            out.append((head if top else None, n.least, n.depth, None if top else n.parent.least, n.convs, n.children, n.leaves, n.saved, n.digest,
                        before[:n.depth] if top else None))
        nodes.clear()

    def batch() -> pa.RecordBatch:
        made = pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
        out.clear()
        return made

    for rows in batches:
        for name, digests, words, conv_id in zip(*[rows[c].to_pylist() for c in ("head", "path", "words", "conv_id")], strict=True):
            if name != head:
                finish()
                head, path = name, None
            if digests != path:
                top = len(name.rstrip(ENDED)) // DIGITS
                shared = top
                while way and shared < top + len(way) - 1 and digests[shared * DIGITS:(shared + 1) * DIGITS] == path[shared * DIGITS:(shared + 1) * DIGITS]:
                    shared += 1
                while len(way) > shared - top + 1:
                    way.pop().close()
                for depth in range(top + len(way), len(words) + 1):
                    way.append(Node(way[-1] if way else None, depth, words[depth - 1] if depth else 0))
                    nodes.append(way[-1])
                path, before = digests, words
            way[-1].end(conv_id)
        if len(out) > 10_000:
            yield batch()
    finish()
    if out:
        yield batch()


def trie(conversations: DataFrame) -> DataFrame:
    """Return a row for each beginning that conversations have, from the empty one (depth 0).

    conversations: conv_id and turns, as sequences() gives; one without turns
    belongs to the root alone. conv_id: the least of those that begin so
    (members); depth: turns of the beginning; parent_conv_id: the parent's
    conv_id; n_convs: members; n_children; n_leaves: childless nodes below, or
    the node itself; saved_tokens: words that need not be repeated for members
    when each node at or below this one is kept once; ends_sha256: digest of
    the comma-joined conv_ids of members that end here, in order. No
    conversations, no rows.
    """
    rows = conversations.select("conv_id", F.array_join("turns.key", "").alias("path"), F.coalesce("turns.words", F.array().cast("array<long>")).alias("words"))
    nodes = stored(contained(rows).select("head", "path", "words", "conv_id").repartition("head")
                   .sortWithinPartitions("head", "path", "conv_id").mapInArrow(swept, SWEPT), "nodes")
    tops = nodes.where("head IS NOT NULL")
    ended = F.col("head").endswith(ENDED)

    def above(last: Column) -> Column:
        return F.explode(F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last)))

    def own_words(depth: Column) -> Column:
        return F.coalesce(F.get("words", (depth - 1).cast("int")), F.lit(0))

    # Each container adds to all nodes above it; one of ended conversations also to the node where they end.
    parts = tops.select("*", above(F.when(ended, F.col("depth")).otherwise(F.col("depth") - 1)).alias("at"))
    upper = parts.groupBy(beginning(F.col("head"), F.col("at")).alias("path"), F.col("at").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum(F.when(ended, 0).otherwise(F.col("n_leaves"))).alias("n_leaves"),
        F.sum(F.when(ended, 0).otherwise(F.col("saved_tokens"))).alias("below"), F.max(own_words(F.col("at"))).alias("own"),
        F.max(F.when(ended & (F.col("at") == F.col("depth")), F.col("ends_sha256"))).alias("ends_sha256"))
    upper = stored(upper.withColumn("own", (F.col("n_convs") - 1) * F.col("own")), "upper")
    saved = upper.select("own", "path", above(F.col("depth")).alias("at")).groupBy(beginning(F.col("path"), F.col("at")).alias("path")).agg(F.sum("own").alias("own"))
    # The children of upper nodes: other upper nodes and the tops of containers.
    parent = beginning(F.col("path"), F.col("depth") - 1)
    children = (upper.where("depth > 0").select("path", "depth")
                .union(tops.where(~ended).select("head", "depth")).groupBy(parent.alias("path")).agg(F.count("*").alias("n_children")))
    upper = upper.drop("own").join(saved, "path").join(children, "path", "left").withColumns({
        "saved_tokens": F.col("below") + F.col("own"), "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.greatest("n_leaves", F.lit(1))})
    columns = [c for c in nodes.columns if c not in ("head", "words")]
    below = upper.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).select("path", *[c for c in columns if c != "parent_conv_id"])
    below = below.unionByName(tops.where(~ended).select(F.col("head").alias("path"), *[c for c in columns if c != "parent_conv_id"]))
    below = below.withColumn("parent", F.when(F.col("depth") > 0, parent)).join(
        upper.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return nodes.where("head IS NULL").select(*columns).unionByName(below.select(*columns))
