"""Divide documents into shards of near-equal size by a k-d tree over their metadata.

The root holds all documents.  A node is split in two at a weighted median
along the dimension in which its documents are spread most widely, weights
being sizes in bytes, until every leaf holds one shard's worth.  Documents of
a shard are therefore alike in length, language and script.  Equal texts of
one language share a shard unless a cut has to part a large group to keep the
sizes near equal.

Medians are found without sorting: the bytes of every node are counted in
classes of the chosen dimension, and the class where the cut falls is
divided again until what is left in it no longer matters.  All nodes of a
level share each pass, and the tree is one expression over a row's keys, so
rows are written once.  What the driver holds grows with the number of shards
only.  Where shards hold few documents, some small ones change places at the
end, since no cut between two documents comes near the wanted size there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statsmith.llm.common import read_table, unit_hash
from statsmith.session import materialize

SHARDS = 40

# Bytes that a stored document takes beside its text.
ROW_BYTES = 16

# Classes that a range of keys is divided into in one pass.
CLASSES = 1 << 10

# A cut may miss its place by this share of a shard.
TOLERANCE = 0.001

# Bits of a key: the coordinate first, then the text, then the document.
COORDINATE_BITS, TEXT_BITS, ROW_BITS = 22, 20, 20

# Copies of one text that no cut parts; a larger group is parted where it outweighs the tolerance.
FEW_COPIES = 16

# Groups of equal texts of each shard that may change places when shards are evened out.
MOVABLE = 64

# An exchange must bring a shard nearer to the mean by this share of it.
WORTH_MOVING = 0.005

# Rows that are numbered together.
ROWS_PER_SLICE = 4096


def _coordinates() -> list[Column]:
    """Length, language and bytes per character as numbers in [0, 1); languages are placed by hash."""
    return [
        F.least(F.log2(F.col("size")) / 40, F.lit(0.999999)),
        unit_hash(F.lit("lang"), F.col("lang").isNull(), "lang"),
        F.least(F.col("size") / (F.col("n_chars") + ROW_BYTES) / 4, F.lit(0.999999)),
    ]


def _key(coordinate: Column) -> Column:
    """A long that sorts by the coordinate and gives documents at the same place an order.

    Equal texts with equal metadata lie next to each other, so a cut parts
    them only where their group is larger than the room left.
    """
    place = F.floor(coordinate * (1 << COORDINATE_BITS)).cast("long")
    text = F.shiftrightunsigned(F.xxhash64("text_crc32", "size"), 64 - TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - ROW_BITS)
    return F.shiftleft(F.shiftleft(place, TEXT_BITS) + text, ROW_BITS) + row


def _split(cuts: dict[int, tuple[int, int]], nodes: dict[int, Column], node: int = 1) -> Column:
    """The tree as one expression: ``nodes`` gives each node's value, ``cuts`` each split's dimension and last key on the left.

    The halves of node n are nodes 2n and 2n + 1.
    """
    if node not in cuts:
        return nodes.get(node, F.lit(None))
    dimension, last = cuts[node]
    return F.when(F.col(f"k{dimension}") <= last, _split(cuts, nodes, 2 * node)).otherwise(_split(cuts, nodes, 2 * node + 1))


def _extents() -> list[Column]:
    """Bytes, rows and the lowest and highest key of each dimension."""
    return [F.sum("size").alias("bytes"), F.count("*").alias("n"), F.array(*[F.min(f"k{d}") for d in range(3)]).alias("low"), F.array(*[F.max(f"k{d}") for d in range(3)]).alias("high")]


def _merged(parts: list) -> dict:
    return {"bytes": sum(p["bytes"] for p in parts), "low": [min(p["low"][d] for p in parts) for d in range(3)], "high": [max(p["high"][d] for p in parts) for d in range(3)]}


def _find_cuts(rows: DataFrame, cuts: dict[int, tuple[int, int]], nodes: dict[int, dict], shares: dict[int, float], allowed: float) -> tuple[dict, dict]:
    """Where to split each node, and the extents of both halves.

    ``nodes`` holds the nodes' own extents and ``shares`` the part of their bytes that goes left.
    """
    found, halves = {}, {}
    widest = {n: max(range(3), key=lambda d: e["high"][d] - e["low"][d]) for n, e in nodes.items()}
    ranges = {n: (e["low"][widest[n]], e["high"][widest[n]]) for n, e in nodes.items()}
    wanted = {n: e["bytes"] * shares[n] for n, e in nodes.items()}
    sides = {n: ([], []) for n in nodes}
    while ranges:
        # Every row in a node's present range gets one number for its node and class.
        places = {}
        for n, (low, high) in ranges.items():
            key, width = f"k{widest[n]}", -(-(high - low + 1) // CLASSES)
            places[n] = F.when(F.col(key).between(low, high), F.expr(f"{n * CLASSES} + ({key} - {low}) div {width}"))
        classes = {n: [] for n in ranges}
        for c in rows.groupBy(_split(cuts, places).alias("class")).agg(*_extents()).collect():
            if c["class"] is not None:
                classes[c["class"] // CLASSES].append(c)
        for n, held in classes.items():
            d, (left, right) = widest[n], sides[n]
            held.sort(key=lambda c: c["class"])
            while held[0]["bytes"] < wanted[n] and len(held) > 1:
                wanted[n] -= held[0]["bytes"]
                left.append(held.pop(0))
            middle = held.pop(0)
            right += held
            low, high = middle["low"][d], middle["high"][d]
            if middle["bytes"] > allowed and low < high and (low >> ROW_BITS < high >> ROW_BITS or middle["n"] > FEW_COPIES):
                ranges[n] = (low, high)
                continue
            # Cut at the nearer end of the class.
            after = wanted[n] >= middle["bytes"] / 2
            (left if after else right).append(middle)
            found[n] = (d, high if after else low - 1)
            halves |= {2 * n + side: _merged(parts) for side, parts in enumerate((left, right)) if parts}
            del ranges[n]
    return found, halves


def _exchanges(loads: dict[int, int], groups: dict[int, list[tuple[int, tuple]]]) -> dict[tuple, int]:
    """New shards for some groups, found by exchanges between two shards that bring both nearer to the mean.

    Shards that differ most come first.  An exchange moves one group, or two in opposite directions.
    """
    moved, least = {}, WORTH_MOVING * sum(loads.values()) / len(loads)
    nothing = (0, None)
    while True:
        pairs = sorted(((loads[a] - loads[b], a, b) for a in loads for b in loads if loads[a] - loads[b] > 2 * least), reverse=True)
        for gap, full, spare in pairs:
            net = np.subtract.outer([g[0] for g in groups[full]], [0, *[g[0] for g in groups[spare]]])
            off = np.where((net >= least) & (net <= gap - least), abs(gap - 2 * net), gap)
            if off.size and off.min() < gap:
                break
        else:
            return moved
        i, j = np.unravel_index(off.argmin(), off.shape)
        for group, old, new in ((groups[full][i], full, spare), ([nothing, *groups[spare]][j], spare, full)):
            if group != nothing:
                groups[old].remove(group)
                groups[new].append(group)
                moved[group[1]] = new
                loads[old] -= group[0]
                loads[new] += group[0]


def level_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Even out shards that hold few documents each, where no cut between two documents comes near the wanted size.

    The smallest groups of equal texts of each shard, ``MOVABLE`` at most, may
    change places.  In large shards they weigh too little to be worth it.
    """
    group = ["shard", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"))
    loads = dict.fromkeys(range(shards), 0) | {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    smallest = Window.partitionBy("shard").orderBy("bytes", "text_crc32", "size")
    movable = {s: [] for s in loads}
    for r in groups.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= MOVABLE).collect():
        movable[r["shard"]].append((r["bytes"], (r["shard"], r["text_crc32"], r["size"])))
    moved = [(*key, new) for key, new in _exchanges(loads, movable).items()]
    if not moved:
        return rows
    moves = rows.sparkSession.createDataFrame(moved, "shard int, text_crc32 long, size long, new int")
    return rows.join(F.broadcast(moves), group, "left").withColumn("shard", F.coalesce("new", "shard")).drop("new")


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with ``size``, ``doc_id``, ``text_crc32``, ``lang`` and ``n_chars``."""
    rows = rows.withColumns({f"k{d}": _key(c) for d, c in enumerate(_coordinates())})
    rows = materialize(rows.drop("lang", "n_chars"), "shard-keys")
    root = rows.agg(*_extents()).first()
    allowed = TOLERANCE * (root["bytes"] or 0) / shards
    # Each node's first shard and number of shards.
    tree, extents, cuts, leaves = {1: (0, shards)}, {1: root} if root["n"] else {}, {}, {}
    while tree:
        # A node without documents is not split.
        whole = {n for n, (_, count) in tree.items() if count == 1 or n not in extents}
        leaves |= {n: F.lit(tree[n][0]) for n in whole}
        tree = {n: node for n, node in tree.items() if n not in whole}
        found, extents = _find_cuts(rows, cuts, {n: extents[n] for n in tree}, {n: count // 2 / count for n, (_, count) in tree.items()}, allowed)
        cuts |= found
        tree = {half: node for n, (first, count) in tree.items() for half, node in (
            (2 * n, (first, count // 2)), (2 * n + 1, (first + count // 2, count - count // 2)))}
    placed = rows.withColumn("shard", _split(cuts, leaves).cast("int")).drop("k0", "k1", "k2")
    return level_shards(placed, shards)


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, in an order that depends on the ids only.

    Shards are numbered in slices of some thousand rows, each starting where
    the counts of the slices before it end, so no task holds a whole shard.
    """
    slices = max(1, rows.count() // (SHARDS * ROWS_PER_SLICE))
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), "doc_id", "text_crc32"), F.lit(slices)))
    counts = sliced.groupBy("shard", "slice").count()
    starts = counts.select("shard", "slice", (F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32")) - 1
    return sliced.withColumn("place", place).join(starts, ["shard", "slice"]).withColumn("slot", F.col("start") + F.col("place")).drop("slice", "place", "start")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is the text's UTF-8 bytes and 16 for the row; a null text has
    none.  Null languages have a place of their own.  With fewer
    documents than shards some shards stay empty.  Repeated rows may share a
    shard and have slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "lang", F.length(text).alias("n_chars"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return number_rows(materialize(assign_shards(rows, shards), "shards"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_documents(read_table(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
