"""Format conversations for training by a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn
becomes text segments with a loss flag: the model learns only the flagged ones.
Marks begin with "<|"; inside texts a backslash keeps the two characters apart,
which is undone when reading back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = {
    "turn": "<|turn|>",  # before the role
    "text": "<|text|>",  # between role and text
    "end": "<|end|>\n",  # after the text
    "loss": ["assistant"],
    # The roles that may follow each; "" is the start. A conversation ends after a role in "last".
    "next": {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]},
    "last": ["assistant"],
}


def escape(text: Column) -> Column:
    """One more backslash between "<" and "|", however many are there."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """Return conv_id, n_turns, valid and segments (array of text and loss) of every conversation.

    turns: conv_id, turn, role and text. Turns are ordered by number, role and
    text; repeated rows are turns of their own. A null role or text is empty.
    Rows without conv_id form one conversation. valid tells whether the roles
    follow the template's order; invalid conversations are formatted all the
    same. Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    allowed = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, after in template["next"].items() for b in after]
    # The state is the last role, or null once an order was broken.
    state = F.aggregate("turns", F.lit(""), lambda s, t: F.when(
        F.array_contains(F.array(*allowed), F.struct(s.alias("a"), t["role"].alias("b"))), t["role"]))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template["turn"]), escape(t["role"]), F.lit(template["text"])), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(template["loss"])),
        segment(F.lit(template["end"]), F.lit(False)))))
    return ordered.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                          F.coalesce(state.isin(template["last"]), F.lit(False)).alias("valid"), segments.alias("segments"))


def written(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """The text under the loss flags, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: dict = TEMPLATE) -> Column:
    """The turns (role and text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        at = F.instr(part, template["text"])
        text = part.substr(at + len(template["text"]), F.length(part) - at - len(template["text"]) - len(template["end"]) + 1)
        return F.struct(unescape(part.substr(F.lit(1), at - 1)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, template["turn"].replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when read back, as counts and digests, one row for each."""
    rows = format_conversations(turns).select("conv_id", "valid", written("segments").alias("formatted"),
                                              learned("segments").alias("learned"))
    rows = rows.withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
