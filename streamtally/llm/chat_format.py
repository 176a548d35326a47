"""Formatting reply trees as training conversations.

Messages point to the message they answer. Self-joins of doubling reach find every message's distance and
score up to its root, so a thread of a thousand turns takes ten joins. The best-scored branches of each
tree are then walked back, again by doubling, and each becomes one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import cut_lineage

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break every ``<|`` by a backslash; one that already has backslashes between gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _reach(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message with its depth and total score from the root, and its ancestors 1, 2, 4, ... up.

    A message whose parent is missing is a root. Messages that answer each other in a circle have no root
    and are left out.
    """
    ids = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    level = messages.join(ids, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), F.lit(1).alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total")
    )
    levels = [cut_lineage(level)]
    longest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(levels) - 1) < longest and not levels[-1].where("up is not null").isEmpty():
        below, above = levels[-1].alias("a"), levels[-1].alias("b")
        joined = below.join(above, (F.col("a.tree_id") == F.col("b.tree_id")) & (F.col("a.up") == F.col("b.message_id")), "left")
        levels.append(
            cut_lineage(
                joined.select(
                    "a.tree_id",
                    "a.message_id",
                    F.col("b.up").alias("up"),
                    (F.col("a.depth") + F.coalesce("b.depth", F.lit(0))).alias("depth"),
                    (F.col("a.total") + F.coalesce("b.total", F.lit(0.0))).alias("total"),
                )
            )
        )
    return levels[-1].where("up is null"), levels


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree: tree_id, branch, message_id, depth.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id and score. A path's score is the
    mean of its messages' (null is 0); ties go to the longer path, then to the smaller leaf id.
    """
    rooted, levels = _reach(messages)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = rooted.join(answered, ["tree_id", "message_id"], "left_anti")
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    paths = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches).select("tree_id", "branch", "message_id")
    for level in reversed(levels):
        up = level.where("up is not null").select("tree_id", "message_id", "up")
        more = paths.join(up, ["tree_id", "message_id"]).select("tree_id", "branch", F.col("up").alias("message_id"))
        paths = cut_lineage(paths.unionByName(more))
    return paths.join(rooted.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"])


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted text per chosen branch, with the spans a model should learn from.

    ``messages`` has tree_id, message_id, parent_id, score, role and text; other columns are ignored.
    Returns tree_id, branch, formatted, loss_mask (start and length in code points of each ``learn``
    turn's text inside ``formatted``). Control strings inside texts and roles are escaped reversibly; null
    texts and roles are empty; trees whose id is null are left out.
    """
    messages = messages.where("tree_id is not null and message_id is not null")
    chosen = best_branches(messages.select("tree_id", "message_id", "parent_id", "score"), branches)
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit(BODY))
    so_far = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        chosen.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .withColumn("part", F.concat(head, text, F.lit(END)))
        .withColumn("length", F.char_length(text).cast("long"))
        .withColumn("start", F.coalesce(F.sum(F.char_length("part")).over(so_far), F.lit(0)) + F.char_length(head))
        .withColumn("span", F.when(F.col("role") == learn, F.struct("start", "length")))
    )
    ordered = F.array_sort(F.collect_list(F.struct("depth", "part", "span")))
    return (
        turns.groupBy("tree_id", "branch")
        .agg(ordered.alias("turns"))
        .select(
            "tree_id",
            "branch",
            F.array_join(F.col("turns.part"), "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_mask"),
        )
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text, as structs of role and text."""
    parts = F.slice(F.split(F.col(formatted), r"<\|im_start\|>"), 2, F.lit(1 << 30))

    def turn(part: Column) -> Column:
        sides = F.split(F.substring_index(part, END, 1), r"<\|im_sep\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: str = "formatted", mask: str = "loss_mask") -> Column:
    """All text under the loss mask, unescaped, one span after the other."""
    spans = F.transform(mask, lambda s: unescape(F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(spans, "")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Rows of plain conversations (conv_id, turn, role, text) as reply trees in which each turn answers the last."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), F.lit(0.0).alias("score"), "role", "text"
    ).withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0)))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Plain conversations formatted and read back: what each holds, as lengths and SHA-256 digests."""
    formatted = format_conversations(conversation_messages(turns)).withColumns({"turns": read_turns(), "learned": read_learned()})
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
