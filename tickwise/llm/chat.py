"""Turn reply trees into formatted training conversations.

A conversation is a tree of messages.  Its root-to-leaf paths are found by
self-joins in which every message learns its ancestor 1, 2, 4, ... steps up,
so a thread of n messages takes log2(n) joins.  Branches are ranked by the
mean score of their messages, then by length; each chosen path becomes one
text.

The template marks a system text as ``[SYS] .. [/SYS]``, a user text as
``[INST] .. [/INST]``, an assistant text as ``<s> .. </s>`` and any other role
as ``[ROLE name] .. [/ROLE]``.  Such marks inside a message get a backslash
after their bracket and backslashes are doubled, so a message can't pose as a
turn and every text can be read back exactly.  The loss mask covers assistant
texts.

Messages whose parent is missing start a tree, those on a cycle of parents
are left out.  Missing texts and roles are empty.  One formatted conversation
is one string, so its messages meet in one task; all joins before that are
spread over the messages.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
CONTROL = r"([\[<])(/?(?:SYS|INST|ROLE|s>))"

TURN = re.compile(r"(?s)(?:\[(SYS|INST|ROLE ([^\]]*))\]|<s>) (.*?) (?:\[/(?:SYS|INST|ROLE)\]|</s>)")
READ = "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\$2")


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def threads(rows: DataFrame) -> DataFrame:
    """Messages (conv_id, node, parent, role, text, score) of conversations stored as rows by turn.

    Every row is a message that answers the row before it, repeated rows
    included.  Rows of one turn are ordered by role and text, and rows without a
    turn come first.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return rows.select(
        "conv_id", place.alias("node"), F.when(place > 1, place - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def _doubled(level: DataFrame) -> DataFrame:
    """Let every pointer skip to the ancestor's own ancestor; finished messages stay as they are."""
    step = level.select(
        F.col("conv_id").alias("c"), F.col("node").alias("n"), F.col("up").alias("up2"),
        F.col("depth").alias("depth2"), F.col("total").alias("total2"),
    )
    moved = (
        level.where("up is not null")
        .join(step, (F.col("c") == F.col("conv_id")) & (F.col("n") == F.col("up")), "left")
        .select(
            "conv_id", "node", F.col("up2").alias("up"),
            (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total"),
        )
    )
    return level.where("up is null").unionByName(moved)


def paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths: rows of (conv_id, branch, node, depth), roots at depth 1."""
    level = messages.select(
        "conv_id", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")
    )
    levels, open_before = [stored(level, "ancestors")], None
    while (still_open := levels[-1].where("up is not null").count()) and still_open != open_before:
        levels.append(stored(_doubled(levels[-1]), "ancestors"))
        open_before = still_open
    whole = levels[-1].where("up is null").select("conv_id", "node", "depth", "total")
    parents = levels[0].select("conv_id", F.col("up").alias("node")).distinct()
    leaves = whole.join(parents, ["conv_id", "node"], "left_anti")
    rank = F.struct(F.col("total") / F.col("depth"), "depth", "node")
    chosen = None
    for branch in range(1, branches + 1):
        best = leaves.groupBy("conv_id").agg(F.max_by("node", rank).alias("node")).withColumn("branch", F.lit(branch))
        best = stored(best, "branches") if branches > 1 else best
        chosen = best if chosen is None else chosen.unionByName(best)
        leaves = leaves.join(best, ["conv_id", "node"], "left_anti")
    # From a leaf 2^k steps up, then from both 2^(k-1) steps, and so on: every message of the path once.
    members = chosen.select("conv_id", "branch", "node")
    for level in reversed(levels[:-1]):
        members = (
            members.join(level.where("up is not null").select("conv_id", "node", "up"), ["conv_id", "node"], "left")
            .select("conv_id", "branch", F.explode(F.array("node", "up")).alias("node"))
            .where("node is not null")
        )
    return members.join(whole.select("conv_id", "node", "depth"), ["conv_id", "node"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: conv_id, branch, ``text`` and ``mask``.

    ``mask`` lists (start, length) of the assistant texts in code points.
    """
    messages = stored(messages, "messages")
    role = F.col("role")
    opening, closing = F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("] ")), F.lit(" [/ROLE]")
    for name, (first, last) in MARKS.items():
        opening = F.when(role == name, F.lit(first)).otherwise(opening)
        closing = F.when(role == name, F.lit(last)).otherwise(closing)
    turns = messages.join(paths(messages, branches), ["conv_id", "node"]).select(
        "conv_id", "branch", "depth", "role", opening.alias("opening"), escape(F.col("text")).alias("body"), closing.alias("closing")
    )
    turns = turns.withColumn("turn", F.concat("opening", "body", "closing"))
    before = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("opening")
    span = F.when(role == "assistant", F.struct(F.col("start"), F.length("body").cast("long").alias("length")))
    return (
        turns.withColumn("start", start)
        .groupBy("conv_id", "branch")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "turn"))).alias("turns"), F.sort_array(F.collect_list(span)).alias("mask"))
        .select("conv_id", "branch", F.array_join("turns.turn", "").alias("text"), "mask")
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    roles = {"SYS": "system", "INST": "user", None: "assistant"}
    return [(unquote_plus(m[2]) if m[2] is not None else roles[m[1]], unescape(m[3])) for m in TURN.finditer(text)]


def _described(texts: pa.Array, masks: pa.Array) -> pa.Array:
    out = []
    for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
        turns = read_turns(text)
        loss = "".join(unescape(text[m["start"] : m["start"] + m["length"]]) for m in mask)
        out.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
        })
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())])
    return pa.array(out, kind)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored by turn, read them back, and describe what was read."""
    formatted = format_conversations(threads(conversations))
    return formatted.select(
        "conv_id", F.arrow_udf(_described, READ)("text", "mask").alias("read"), F.length("text").cast("long").alias("formatted_chars")
    ).select("conv_id", "read.*", "formatted_chars")
