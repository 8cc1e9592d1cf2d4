"""The trie of conversation beginnings, and what its nodes share.

A node stands for all conversations that begin with the same turns.  It is named by the smallest of
them and its depth, so the nodes a conversation names lie below each other in one chain.

Figures of whole subtrees come from an Euler tour, which enters a node, visits what is below it and
exits it again.  Each arc into a node carries the node's own figures.  Within a chain the arcs follow
each other and are added up in order; the tour then has one arc into each chain and one out of it.
Each of these knows the next, and in every round it skips to the one that its next one points to, so
all are ranked after as many rounds as their number has binary digits.  The sum at the way out less
the sum at the way in is what lies between, the subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.llm.batches import stored

SIBLING_GROUPS = 1024    # a node's chains are put in order in so many groups
IDS_PER_CHUNK = 10_000   # ids of equal conversations are joined into texts of at most so many
FIGURES = ("n_leaves", "saved")


def in_blocks(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` stored in ``order``, with the number of the part that each lies in as ``block``."""
    return stored(rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "blocks")


def running(rows: DataFrame, key: str, order: list[Column], totals: dict[str, tuple]) -> DataFrame:
    """``rows`` with running totals over the rows of a key up to each row, by ``order``.

    ``totals`` names each with its aggregate function, its value and how two totals make one.  Rows
    are added up inside their ``block`` first, so a key with very many rows is many tasks' work.
    """
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(F.col(key).alias("_key"), F.col("block").alias("_block")).agg(
        *[combine(value).alias(f"_{name}") for name, (combine, value, _) in totals.items()])
    # Few keys lie in more than one block.
    earlier = stored(
        blocks.select("_key", "_block", *[totals[name][0](f"_{name}").over(before).alias(f"_{name}") for name in totals])
        .where(F.coalesce(*[f"_{name}" for name in totals]).isNotNull()), "earlier-blocks")
    here = rows.select("*", *[combine(value).over(inside).alias(name) for name, (combine, value, _) in totals.items()])
    return here.join(earlier, (F.col(key) == F.col("_key")) & (F.col("block") == F.col("_block")), "left").select(
        *rows.columns,
        *[F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(both(F.col(name), F.col(f"_{name}"))).alias(name)
          for name, (_, _, both) in totals.items()])


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, text_bytes, node, above`` for each turn: two numbers that tell the sequence
    of turns up to it from all others, and the same for the sequence before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = in_blocks(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("said"),
            F.xxhash64(F.lit(1), text, role).alias("also_said"), F.octet_length(text).cast("long").alias("text_bytes")),
        F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said"))
    order = [F.col("turn").asc_nulls_first(), F.col("said"), F.col("also_said")]
    placed = running(rows, "conv_id", order, {"depth": (F.sum, F.lit(1).cast("long"), lambda a, b: a + b)})
    # A hash of each turn and its place; the exclusive or of these stands for the sequence.
    both = lambda a, b: a.bitwiseXOR(b)
    marked = placed.withColumns({"one": F.xxhash64("depth", "said"), "two": F.xxhash64("also_said", "depth")})
    hashed = running(marked, "conv_id", [F.col("depth")], {
        "all_one": (F.bit_xor, F.col("one"), both), "all_two": (F.bit_xor, F.col("two"), both)})
    return hashed.select(
        "conv_id", "depth", "text_bytes", F.struct("all_one", "all_two").alias("node"),
        F.struct(both(F.col("all_one"), F.col("one")).alias("all_one"),
                 both(F.col("all_two"), F.col("two")).alias("all_two")).alias("above"))


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from chunks sorted by node and id."""
    node, digest = None, None
    schema = pa.schema([("node", batches_type()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if node is not None:
                    done.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row["node"], hashlib.sha256(row["ids"].encode())
            else:
                digest.update(f",{row['ids']}".encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)


def batches_type() -> pa.DataType:
    return pa.struct([("all_one", pa.int64()), ("all_two", pa.int64())])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from the node at which each conversation (``conv_id``) ends.

    Ids are joined in chunks first, so a node at which very many conversations end needs one row for
    each chunk where its digest is made.
    """
    chunks = stored(
        ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
            F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
        .withColumn("several", F.lit(False)), "ends")
    counted = chunks.groupBy("node").agg(F.count("*").alias("n"))
    many = stored(counted.where("n > 1").select("node"), "nodes-with-many-ends")
    long = (
        chunks.join(many, "node", "left_semi").select("node", "chunk", "ids")
        .repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
        .mapInArrow(_joined_hashes, "node struct<all_one: bigint, all_two: bigint>, ends_sha256 string")
    )
    return chunks.join(many, "node", "left_anti").select("node", F.sha2("ids", 256).alias("ends_sha256")).unionByName(long)


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, parent_conv_id, n_convs, last_bytes, ends_sha256`` for each node."""
    found = stored(beginnings(turns), "beginnings")
    ids = found.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    root = F.struct(F.lit(0).cast("long").alias("all_one"), F.lit(0).cast("long").alias("all_two"))
    none = F.lit(0).cast("long")
    everything = found.unionByName(ids.distinct().select(
        "conv_id", none.alias("depth"), none.alias("text_bytes"), root.alias("node"), F.lit(None).cast(
            "struct<all_one: bigint, all_two: bigint>").alias("above")))
    nodes = stored(everything.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("text_bytes").alias("last_bytes"),
        F.max("above").alias("above")), "trie-nodes")
    ends = everything.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("above"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["above", "depth"], "left").join(end_digests(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "last_bytes",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def next_siblings(chains: DataFrame) -> DataFrame:
    """``chain, next_chain``: the chains that begin below one chain (``up``), each with the one that
    the tour enters after it.  The order is any; groups keep a chain with very many below it from
    being one task's work."""
    grouped = chains.withColumn("part", F.pmod(F.xxhash64("chain"), F.lit(SIBLING_GROUPS)))
    firsts = grouped.groupBy("up", "part").agg(F.min("chain").alias("first"))
    after = firsts.select("up", "part", F.lead("first").over(Window.partitionBy("up").orderBy("part")).alias("next_first"))
    inside = F.lead("chain").over(Window.partitionBy("up", "part").orderBy("chain"))
    return grouped.withColumn("inside", inside).join(after, ["up", "part"]).select(
        "chain", F.coalesce("inside", "next_first").alias("next_chain"))


def rank_tour(arcs: DataFrame) -> DataFrame:
    """``arcs`` (chain, out, next_chain, next_out and figures) with each figure summed from the arc to
    the end of the tour.  The last arc has no next one."""
    names = ["chain", "out", "next_chain", "next_out", *FIGURES]
    ranked = stored(arcs.select(*names), "tour")
    for _ in range(max(ranked.count() - 1, 1).bit_length()):
        ahead = ranked.select(*[F.col(name).alias(f"_{name}") for name in names])
        # Arcs that have reached the end only wait, so they take no part in the join.
        moving = ranked.where("next_chain is not null").join(
            ahead, (F.col("next_chain") == F.col("_chain")) & (F.col("next_out") == F.col("_out")))
        ranked = stored(
            ranked.where("next_chain is null").unionByName(moving.select(
                "chain", "out", F.col("_next_chain").alias("next_chain"), F.col("_next_out").alias("next_out"),
                *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in FIGURES])), "tour")
    return ranked


def subtree_figures(nodes: DataFrame) -> DataFrame:
    """``nodes`` (conv_id, depth, parent_conv_id and its own figures) with each figure summed over the
    node's subtree."""
    none = F.lit(0).cast("long")
    heads = stored(
        nodes.where("parent_conv_id is null or parent_conv_id <> conv_id")
        .select(F.col("conv_id").alias("chain"), F.col("parent_conv_id").alias("up"), (F.col("depth") - 1).alias("fork")),
        "chains")
    below = heads.where("up is not null")
    sums = nodes.groupBy(F.col("conv_id").alias("chain")).agg(*[F.sum(name).alias(name) for name in FIGURES])
    first = below.groupBy("up").agg(
        F.min_by("chain", F.struct(F.pmod(F.xxhash64("chain"), F.lit(SIBLING_GROUPS)), "chain")).alias("first"))
    into = (
        sums.join(first, F.col("chain") == F.col("up"), "left")
        .select("chain", F.lit(False).alias("out"), F.coalesce("first", "chain").alias("next_chain"),
                F.col("first").isNull().alias("next_out"), *FIGURES))
    out = heads.join(next_siblings(below), "chain", "left").select(
        "chain", F.lit(True).alias("out"), F.coalesce("next_chain", "up").alias("next_chain"),
        F.col("next_chain").isNull().alias("next_out"), *[none.alias(name) for name in FIGURES])
    ranked = rank_tour(into.unionByName(out))
    whole = stored(ranked.groupBy("chain").agg(*[
        (F.max(F.when(~F.col("out"), F.col(name))) - F.max(F.when(F.col("out"), F.col(name)))).alias(name)
        for name in FIGURES]), "chain-figures")

    # Inside a chain: what hangs on each node, added up from the top, is no longer below the next.
    hanging = below.join(whole, "chain").groupBy(F.col("up").alias("conv_id"), F.col("fork").alias("depth")).agg(
        *[F.sum(name).alias(f"side_{name}") for name in FIGURES])
    own = nodes.join(hanging, ["conv_id", "depth"], "left").select(*nodes.columns, *[
        (F.col(name) + F.coalesce(f"side_{name}", none)).alias(f"here_{name}") for name in FIGURES])
    passed = running(in_blocks(own, "conv_id", "depth"), "conv_id", [F.col("depth")], {
        f"passed_{name}": (F.sum, F.col(f"here_{name}"), lambda a, b: a + b) for name in FIGURES})
    return passed.join(whole.select(F.col("chain").alias("conv_id"), *[F.col(n).alias(f"whole_{n}") for n in FIGURES]),
                       "conv_id").select(
        *[c for c in nodes.columns if c not in FIGURES],
        *[(F.col(f"whole_{n}") - F.col(f"passed_{n}") + F.col(f"here_{n}")).alias(n) for n in FIGURES])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``.

    ``turns`` has conv_id, turn, role and text.  A missing turn number comes first, equal numbers are
    ordered by a hash of role and text, and a null role or text is empty.  Turns without a conv_id are
    left out.  ``conversations`` may name conversations (conv_id) that count although they have no
    turn.  ``n_convs`` conversations begin with the node's turns and are named by the smallest;
    ``saved_tokens`` is what the subtree saves, in bytes of text, if shared turns are stored once;
    ``ends_sha256`` digests the ids of the conversations that end here, in order, comma-joined.
    Without conversations there are no nodes.
    """
    nodes = stored(trie_nodes(turns, conversations), "named-nodes")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    figured = stored(
        nodes.join(children, ["conv_id", "depth"], "left").withColumn(
            "n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                      "saved": (F.col("n_convs") - 1) * F.col("last_bytes")}), "figured-nodes")
    return subtree_figures(figured).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        "ends_sha256")
