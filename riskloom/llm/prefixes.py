"""Shared prefixes of conversations as a tree, with subtree figures from an Euler tour.

Every different sequence of first turns is a node.  A tour walks down into each node and up out of
it, so a subtree is a stretch of the tour, and any sum over a subtree is the difference of two running
totals.  The tour is a linked list of arcs; its order is found by list ranking in a few joins,
whatever the shape of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored
from riskloom.operators.prefix import running_total

#: One arc in so many is a ruler.
_SPACING = 16
#: Lists up to this length are followed arc by arc in one task.
_SHORT_LIST = 100_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps from each arc to the end of a short list."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, steps = table["id"].to_numpy(), table["steps"].to_numpy()
    order = np.argsort(ids)
    after = table["next"].fill_null(-1).to_numpy()
    place = order[np.minimum(np.searchsorted(ids, after, sorter=order), len(ids) - 1)]
    place[after < 0] = -1
    starts = np.ones(len(ids), dtype=bool)
    starts[place[place >= 0]] = False
    walk, following = [int(np.flatnonzero(starts)[0])], place.tolist()
    while len(walk) < len(ids):
        walk.append(following[walk[-1]])
    left = np.empty(len(ids), dtype=np.int64)
    left[walk] = np.cumsum(steps[walk][::-1])[::-1]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(left)], names=["id", "left"])


def list_ranks(links: DataFrame, short: int = _SHORT_LIST, level: int = 0) -> DataFrame:
    """(id, left): the steps from every element of a linked list to its end, its own step included.

    ``links`` is a stored table of id, next (null at the end) and steps, the length of that link.
    About one element in 16 is a ruler.  The others double their reach until they see the next ruler,
    which takes a few rounds at any length; then only the rulers are left to rank, the same way.
    """
    if links.count() <= short:
        return links.repartition(1).mapInArrow(_follow, "id long, left long")

    def ruler(c: str):
        return F.pmod(F.xxhash64(c, F.lit(level)), F.lit(_SPACING)) == 0

    arrived = F.col("next").isNull() | ruler("next")
    there, ahead = links.where(arrived), links.where(~arrived)
    while not ahead.isEmpty():
        known = there.unionByName(ahead).select(F.col("id").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"))
        jumped = stored(ahead.join(known, "next").select(
            "id", F.col("far").alias("next"), (F.col("steps") + F.col("more")).alias("steps")), "reach")
        there, ahead = there.unionByName(jumped.where(arrived)), jumped.where(~arrived)
    ranks = stored(list_ranks(stored(there.where(ruler("id")), "rulers"), short, level + 1), "ruler-ranks")
    return there.join(ranks.withColumnRenamed("id", "next"), "next", "left").select(
        "id", (F.coalesce("left", F.lit(0)) + F.col("steps")).alias("left"))


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """Stored (conv_id, depth, bytes, node, parent): each turn with a key of all turns up to it, and of all before it.

    A key adds up hashes of turn and place, so running totals give it without gathering a conversation.
    """
    word = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(F.to_json(word)).alias("digest"),
        F.octet_length(word["text"]).cast("long").alias("bytes"), F.lit(1).cast("long").alias("one"))
    numbered = running_total(told, ["conv_id", "turn", "digest"], "one", "number")
    starts = numbered.groupBy("conv_id").agg((F.min("number") - 1).alias("start"))
    placed = numbered.join(starts, "conv_id").withColumn("depth", F.col("number") - F.col("start"))
    halves = {f"h{i}": F.conv(F.substring(F.md5(F.concat_ws(":", "depth", "digest")), 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")
              for i in range(2)}
    placed = running_total(placed.select("conv_id", "depth", "bytes", *[v.alias(k) for k, v in halves.items()]),
                           ["conv_id", "depth"], list(halves), "sum")
    before = placed.where("depth = 1").select("conv_id", *[(F.col(f"sum_{h}") - F.col(h)).alias(f"start_{h}") for h in halves])
    up_to = [F.col(f"sum_{h}") - F.col(f"start_{h}") for h in halves]
    keys = placed.join(before, "conv_id").select(
        "conv_id", "depth", "bytes", F.concat_ws(":", "depth", *up_to).alias("node"),
        F.when(F.col("depth") > 1, F.concat_ws(":", F.col("depth") - 1, *[v - F.col(h) for v, h in zip(up_to, halves)]))
        .otherwise("root").alias("parent"))
    return stored(keys, "prefix-keys")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, short: int = _SHORT_LIST) -> tuple[DataFrame, DataFrame]:
    """The tree of shared prefixes, and which conversations end where.

    ``turns`` has conv_id, turn, role and text; turns go by turn (null first), equal ones by a hash of role and
    text.  ``conversations`` may name all conv_ids, those without turns too.  Returns nodes (node, conv_id: the
    smallest member, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens) and ends (node, conv_id).
    A node saves its last text's bytes for each member but one; n_leaves and saved_tokens cover its subtree.

    Null roles and texts are empty ones, rows without conv_id are left out, equal rows are turns of their own,
    and without conversations there is no node.
    """
    keys = _prefix_keys(turns)
    told = keys.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    names = told.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long")).union(
        told.select("conv_id")).where("conv_id is not null").distinct()
    ends = stored(names.join(told, "conv_id", "left").select(F.coalesce("node", F.lit("root")).alias("node"), "conv_id"), "ends")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit("root").alias("node"), F.lit("").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("saved"))
    nodes = keys.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
    nodes = nodes.select("node", "parent", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    # Siblings are neighbours in this order, so the next one has the next number.
    nodes = nodes.unionByName(root).withColumn("one", F.lit(1).cast("long"))
    nodes = stored(running_total(nodes, ["parent", "conv_id"], "one", "number").drop("one"), "nodes")
    families = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), F.max("number").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(families, "node", "left").fillna(0, "n_children")
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                 F.col("number").alias("parent_number"), F.col("last_child").alias("last"))
    nodes = stored(nodes.drop("last_child").join(above, "parent", "left"), "family")

    down, up = F.col("number") * 2, F.col("number") * 2 + 1
    leaf = (F.col("n_children") == 0).cast("long")
    nothing = F.lit(0).cast("long")
    into = F.struct(down.alias("id"), F.coalesce(F.col("first_child") * 2, up).alias("next"), leaf.alias("leaf"), F.col("saved").alias("saved"))
    out_of = F.struct(up.alias("id"), F.when(F.col("number") < F.col("last"), down + 2).otherwise(F.col("parent_number") * 2 + 1).alias("next"),
                      nothing.alias("leaf"), nothing.alias("saved"))
    arcs = stored(nodes.select(F.explode(F.array(into, out_of)).alias("arc")).select("arc.*"), "arcs")
    ranks = stored(list_ranks(arcs.select("id", "next", F.lit(1).cast("long").alias("steps")), short), "ranks")
    tour = arcs.join(ranks, "id").select("id", "leaf", "saved", (-F.col("left")).alias("place"))
    tour = running_total(tour, "place", ["leaf", "saved"], "sum")
    spans = tour.groupBy(F.shiftright("id", 1).alias("number")).agg(
        *[(F.max(f"sum_{c}") - F.min(f"sum_{c}") + F.sum(c)).alias(f"all_{c}") for c in ("leaf", "saved")])
    return nodes.join(spans, "number").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("all_leaf").alias("n_leaves"),
        F.col("all_saved").alias("saved_tokens")), ends


def hash_lists(rows: DataFrame, name: str = "ids_sha256", chunk: int = 500) -> DataFrame:
    """(node, ``name``): SHA-256 of each node's ascending conv_ids, comma-joined.

    The ids are joined in chunks first and hashed chunk by chunk, so that no list has to fit in memory.
    """
    from hashlib import sha256

    numbered = running_total(rows.withColumn("one", F.lit(1).cast("long")), ["node", "conv_id"], "one", "number")
    chunks = numbered.groupBy("node", F.floor(F.col("number") / chunk).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            names, digests = [], []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key != node:
                    if state is not None:
                        names.append(node)
                        digests.append(state.hexdigest())
                    node, state = key, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], names=["node", name])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", name])

    return (chunks.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(digest, f"node string, {name} string"))
