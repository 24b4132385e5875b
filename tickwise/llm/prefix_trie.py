"""Conversations as a trie of shared openings, with totals of every subtree.

A node is a distinct sequence of first turns (role, text); conversations that
start with it are its members.  The root stands for the empty opening.  A node
is keyed by a 128-bit hash of its turns and their places.

Totals are rolled up in bands of ``BAND`` turns.  A node passes its values only
to its ancestors within the band.  The nodes at the tops of the bands form a
trie of their own, a sixteenth as deep, that is rolled up in the same way; its
finished totals then pass through the band above.  So a node is copied 16 times
at most on each level, and a conversation of a million turns takes five levels.

Turns are numbered by a sort over ranges, so one conversation may hold a large
share of all rows.  Rows of one turn are ordered by role and text, rows without a
turn come first, repeated rows are turns of their own.  Missing roles and texts are
empty; rows without a conversation are left out.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import stored

BAND = 16
ENDS_BLOCK = 4096
NOTHING = hashlib.sha256(b"").hexdigest()


def _carried(rows: DataFrame, add, **totals: Column) -> DataFrame:
    """What the earlier parts of a conversation add up to, as ``<name>_before``.

    Only one conversation can reach into a part from an earlier one, so there is
    at most one row for each part.
    """
    parts = rows.groupBy("conv_id", "part").agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    found = parts.select("conv_id", "part", F.max("part").over(earlier).alias("last"), *[add(name).over(earlier).alias(f"{name}_before") for name in totals])
    return F.broadcast(found.where("last is not null").drop("last"))


def openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, words) of every turn, depth counting from 1.

    ``key`` stands for the turns up to this one, ``parent`` for those before it.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text")).where("conv_id is not null")
    # The start of a text decides between parts, the whole text within them.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = rows.select(
        "conv_id", F.monotonically_increasing_id().alias("place"),
        F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = stored(rows, "turns").withColumn("part", F.shiftright("place", 33))
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    rows = rows.join(_carried(rows, F.sum, n=F.count("*")), ["conv_id", "part"], "left")
    rows = rows.withColumn("depth", F.row_number().over(so_far) + F.coalesce("n_before", F.lit(0)))
    rows = rows.withColumns({"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")})
    rows = rows.join(_carried(rows, F.bit_xor, x=F.bit_xor("x"), y=F.bit_xor("y")), ["conv_id", "part"], "left")
    # The hashes of the turns are combined by exclusive or, so one more takes a turn off again.
    for c in "xy":
        rows = rows.withColumn(f"{c}_all", F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))))
    parent = F.struct(*[F.col(f"{c}_all").bitwiseXOR(F.col(c)).alias(c) for c in "xy"])
    return rows.select("conv_id", "depth", F.struct(F.col("x_all").alias("x"), F.col("y_all").alias("y")).alias("key"), parent.alias("parent"), "words")


def _lines(rows: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """Each node's ancestors within its band, itself last.

    The node at the top of a band also gets a line through the band above; there
    ``below`` is true.
    """
    step, height = BAND**level, BAND ** (level + 1)
    band = F.expr(f"depth div {height}")
    bands = F.when((F.col("depth") > 0) & (F.col("depth") % height == 0), F.array(band - 1, band)).otherwise(F.array(band))
    spots = rows.where(F.col("depth") % step == 0).select("conv_id", "depth", "key", F.explode(bands).alias("band"))
    line = F.collect_list("key").over(Window.partitionBy("conv_id", "band").orderBy("depth"))
    spots = spots.select("conv_id", "depth", "key", "band", line.alias("line"))
    # A node's smallest member speaks for it.
    spots = spots.join(nodes.select("conv_id", "depth"), ["conv_id", "depth"], "left_semi")
    return stored(spots.withColumn("below", F.col("band") < band), "trie-lines")


def subtree_totals(rows: DataFrame, nodes: DataFrame, values: DataFrame, names: list[str], deepest: int, level: int = 0) -> DataFrame:
    """(key, depth) and the sums of the named values over the subtree of every node that has values."""
    step, height = BAND**level, BAND ** (level + 1)
    lines, sums = _lines(rows, nodes, level), [F.sum(n).alias(n) for n in names]

    def passed(lines: DataFrame, values: DataFrame) -> DataFrame:
        found = lines.join(values.select("key", *names), "key").select("band", F.posexplode("line").alias("i", "key"), *names)
        return found.groupBy("key", (F.col("band") * height + F.col("i") * step).alias("depth")).agg(*sums)

    inside = passed(lines.where("not below"), values)
    if deepest < height:
        return inside
    inside = stored(inside, "band-totals")
    whole = subtree_totals(rows, nodes, inside.where(F.col("depth") % height == 0), names, deepest, level + 1)
    above = lines.where("below").withColumn("line", F.slice("line", 1, F.size("line") - 1))
    return inside.unionByName(passed(above, whole)).groupBy("key", "depth").agg(*sums)


def _hashed(batches):
    """Hash the sorted blocks of each key as one text, block by block."""
    key, found = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) != key:
                done += [(*key, found.hexdigest())] if key else []
                key, found = (x, y), hashlib.sha256(ids.encode())
            else:
                found.update(b"," + ids.encode())
        yield _hashes(done)
    if key:
        yield _hashes([(*key, found.hexdigest())])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())], ["x", "y", "ends_sha256"])


def end_hashes(rows: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the nodes at which conversations end.

    The hash runs over one text, so one task reads the ids of a node, in sorted
    blocks and without holding them.
    """
    ends = rows.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    blocks = ends.groupBy("key.x", "key.y", F.expr(f"conv_id div {ENDS_BLOCK}").alias("block"))
    blocks = blocks.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashed = blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").mapInArrow(_hashed, "x long, y long, ends_sha256 string")
    return hashed.select(F.struct("x", "y").alias("key"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over (conv_id, turn, role, text).

    ``conversations`` may name further conversations by conv_id, which have no turns.
    A node is named by its smallest member and its depth; ``parent_conv_id`` names
    its parent one turn up.  ``n_leaves`` and ``saved_tokens`` are totals of the
    subtree: its childless nodes, and the words that needn't be read again when
    members share what they have in common.
    """
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    top = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("key"), F.lit(None).cast("struct<x:long,y:long>").alias("parent"), F.lit(0).cast("long").alias("words")
    )
    rows = stored(openings(turns).unionByName(roots), "openings")
    nodes = rows.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.first("words").alias("words")
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select(
        "key", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = subtree_totals(rows, nodes, values, ["n_leaves", "saved_tokens"], deepest).drop("depth")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "key")
        .join(end_hashes(rows), "key", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
    )
