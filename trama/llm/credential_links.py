"""Find credentials in texts, linking the parts of multipart ones.

Some secrets show by themselves: an assignment to a telling name, an access
identifier with its prefix, a long hexadecimal number. Others are weak
candidates, a random-looking key or a service address, and count only where a
complementary part stands near: an interval join within documents decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trama.llm.arrow_text import stored

#: Kind, pattern, the group whose length counts, and its least length.
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WEAK = [
    # 40 characters with capitals, small letters and digits among them
    ("key", r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])"
            r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    ("endpoint", r"""(?:https?|ftps?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 8),
]
#: Which parts make a weak candidate count.
COMPLEMENTS = {"key": ["access", "endpoint"], "endpoint": ["access", "assign", "key"]}
#: Parts belong together within so many characters.
REACH = 400
KINDS = [kind for kind, *_ in STRONG + WEAK]
SPANS = "array<struct<start: int, rank: int, end: int>>"


def spans_of(text: Column, kinds: list[tuple[str, str, int, int]]) -> Column:
    """All matches as (start, rank of the kind, end) in characters, by start."""
    def adding(rank: int, least: int) -> Callable[[Column, Column], Column]:
        def step(done: Column, piece: Column) -> Column:
            begin = done["at"] + F.length(piece["0"])
            end = begin + F.coalesce(F.length(piece["1"]), F.lit(0))
            span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
            fits = F.coalesce(F.length(piece["2"]) >= least, F.lit(False))
            return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], span))
                            .otherwise(done["spans"]).cast(SPANS).alias("spans"))
        return step

    none = F.array().cast(SPANS)
    found = []
    for kind, pattern, group, least in kinds:
        # What lies between the matches and the matches themselves give the places.
        pieces = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
        spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
                            adding(KINDS.index(kind), least), lambda done: done["spans"])
        found.append(F.when(text.rlike(pattern), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def find_credentials(docs: DataFrame) -> DataFrame:
    """Return doc_id, doc, strong and spans of every row.

    strong: the spans that count by themselves; spans: these and the linked
    weak ones; both as (start, rank in KINDS, end) by start, in characters, the
    end exclusive. A null or empty text has none. Repeated rows have the same
    spans. doc identifies doc_id and text. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"),
                                 spans_of(text, STRONG).alias("strong"), spans_of(text, WEAK).alias("weak")), "credentials")
    # Only documents with a weak candidate need the join.
    parts = (scanned.where(F.size("weak") > 0).dropDuplicates(["doc"])
             .select("doc", F.explode(F.concat("strong", "weak")).alias("part")).select("doc", "part.*"))
    weak = parts.where(F.col("rank") >= len(STRONG)).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH))))
    other = parts.select(F.col("doc").alias("_doc"), F.col("start").alias("_start"), F.col("end").alias("_end"),
                         F.col("rank").alias("_rank"),
                         F.explode(F.sequence(F.floor((F.col("start") - REACH) / REACH),
                                              F.floor((F.col("end") + REACH) / REACH))).alias("_cell"))
    fits = F.lit(False)
    for kind, complements in COMPLEMENTS.items():
        fits |= (F.col("rank") == KINDS.index(kind)) & F.col("_rank").isin([KINDS.index(c) for c in complements])
    near = (F.col("_start") <= F.col("end") + REACH) & (F.col("_end") >= F.col("start") - REACH)
    linked = (weak.join(other, (F.col("doc") == F.col("_doc")) & (F.col("cell") == F.col("_cell")) & near & fits, "left_semi")
              # A long span is found in several cells.
              .groupBy("doc").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked")))
    return scanned.join(linked, "doc", "left").select(
        "doc_id", "doc", "strong", F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans"))


def number_of(kind: str) -> Column:
    """How many of a row's strong spans are of this kind."""
    return F.size(F.filter("strong", lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by the mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.concat(done["out"], text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], text.substr(done["at"] + 1, F.length(text))))


def mask_credentials(docs: DataFrame) -> DataFrame:
    """docs with all found credentials masked in text; other rows and columns stay as they are."""
    found = find_credentials(docs).where(F.size("spans") > 0).dropDuplicates(["doc"]).select("doc", "spans")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc")).join(found, "doc", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("spans")))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
