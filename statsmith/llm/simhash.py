"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  To find fingerprints that differ in at most ``k``
bits, the bits are divided into ``m`` parts.  If part ``i`` is allowed
``t_i`` differing bits and the ``t_i`` add up to ``k - m + 1``, every such pair
agrees within its allowance in at least one part; an allowance of -1 leaves
a part out.  Bits that go together are put in the same part, and the
allowances are chosen by dynamic programming on the candidate pairs that
they are expected to cost.  Candidates are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsmith.llm.common import read_table, whole_row
from statsmith.llm.components import connected_components
from statsmith.operators.common import broadcast_if_small
from statsmith.session import materialize

BITS = 64
SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42

# What sending one row costs, in comparisons of two fingerprints.
ROW_COST = 300

# Groups up to this size are compared all at once.
MATRIX_LIMIT = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        cuts = [(0, len(joined))]
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        cuts = [(a, b - 1) for a, b in zip(starts, starts[shingle:])]
    hashed, seed = xxhash.xxh64_intdigest, SEED
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(cuts), 1 << 16):
        part = cuts[first : first + (1 << 16)]
        values = np.fromiter((hashed(joined[a:b], seed) for a, b in part), dtype="<u8", count=len(part))
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(cuts), bitorder="little").view("<i8")[0])


def row_key() -> Column:
    """Id and text of a row as a key that sorts by id, rows without one last; only repeats share it."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``row`` and ``fingerprint`` (long) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", row_key().alias("row"), simhash("text").alias("fingerprint"))


def _bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints (64 x 64 numbers)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.ones((len(values), BITS + 1), dtype=np.float32)
            bits[:, :BITS] = np.unpackbits(values, axis=1, bitorder="little")
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = prints.select("fingerprint").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect()
    together = np.zeros((BITS + 1) ** 2)
    for cell, n in cells:
        together[cell] = n
    together = together.reshape(BITS + 1, BITS + 1)
    n = max(together[BITS, BITS], 1.0)
    mean = together[:BITS, BITS] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(together[:BITS, :BITS] / n - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of near-equal size, each gathering bits that go together."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS * (k + 1)) // parts - (BITS * k) // parts
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: correlation[b, group].sum())
            group.append(best)
            free.remove(best)
        groups.append(group)
    return groups


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def expected_cost(n: int, pairs: float, width: int, allowance: int) -> float:
    """Rows sent and pairs compared if one part of ``width`` bits may differ in ``allowance`` bits.

    ``pairs`` is the number of pairs that agree in the whole part; each bit
    left out multiplies it by the part's effective alphabet per bit.
    """
    if allowance < 0:
        return 0.0
    per_bit = max(1.0, (n * n / 2 / max(pairs, 1.0)) ** (1 / width)) if n else 1.0
    return comb(width, allowance) * (n * ROW_COST + pairs * per_bit**allowance)


def allocate(costs: list[dict[int, float]], budget: int) -> tuple[float, list[int]]:
    """Cheapest allowance for each part with the given sum, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for allowance, extra in options.items():
                entry = (cost + extra, [*chosen, allowance])
                if total + allowance not in following or entry < following[total + allowance]:
                    following[total + allowance] = entry
        best = following
    return best[budget]


def probe_masks(prints: DataFrame, max_distance: int) -> list[int]:
    """The bit masks under which two fingerprints within ``max_distance`` agree at least once."""
    correlation = _bit_correlations(prints)
    plans = {m: group_bits(correlation, m) for m in range(max(1, max_distance - 1), max_distance + 2)}
    keys = [(m, i, _mask(group)) for m, groups in plans.items() for i, group in enumerate(groups)]
    value = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("v")) for k, (_, _, mask) in enumerate(keys)
    ]))
    counts = prints.select(value.alias("x")).groupBy("x.k", "x.v").count().groupBy("k").agg(
        F.sum("count").alias("n"), F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs"),
    ).collect()
    found = {r["k"]: (r["n"], r["pairs"]) for r in counts}
    choices = []
    for m, groups in plans.items():
        costs = []
        for k, (parts, i, _) in enumerate(keys):
            if parts == m:
                n, pairs = found.get(k, (0, 0.0))
                costs.append({t: expected_cost(n, pairs, len(groups[i]), t) for t in range(-1, 3)})
        choices.append((*allocate(costs, max_distance - m + 1), m))
    _, allowances, m = min(choices)
    return [
        _mask([b for b in group if b not in left_out])
        for group, allowance in zip(plans[m], allowances) if allowance >= 0
        for left_out in map(set, combinations(group, allowance))
    ]


def _spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values connected by steps of at most ``max_distance`` bits.

    Small groups with few links return them all.  Otherwise the group is
    searched breadth first, and a value leaves the search once it is reached,
    so a dense group of ``n`` values gives ``n - 1`` links.
    """
    n = len(values)
    if n <= MATRIX_LIMIT:
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance, 1))
        if len(a) <= 2 * n:
            return a, b
    rest, a, b = np.arange(1, n), [], []
    frontier = [0]
    while len(rest):
        if not frontier:
            frontier, rest = [int(rest[0])], rest[1:]
        node = frontier.pop()
        near = np.bitwise_count(values[rest] ^ values[node]) <= max_distance
        if near.any():
            reached = rest[near]
            a.append(np.full(len(reached), node))
            b.append(reached)
            frontier.extend(reached.tolist())
            rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, int), np.empty(0, int))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has distinct values of ``fingerprint`` with a ``node`` each.
    Nodes joined by a chain of near fingerprints are joined by a chain of the
    returned links, which need not hold every single pair.
    """
    masks = probe_masks(prints, max_distance)
    keys = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)]))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            key, values, node = rows["key"].to_numpy(), rows["fingerprint"].to_numpy("int64").view("uint64"), rows["node"].to_numpy()
            cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
            sizes = np.diff(cuts)
            a, b = [], []
            # Groups of a few values at once, by comparing each value with the next ones.
            small = np.repeat(sizes <= 8, sizes)
            for step in range(1, 8):
                at = np.flatnonzero(small[:-step] & (key[step:] == key[:-step]))
                at = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_distance]
                a.append(node[at])
                b.append(node[at + step])
            for k in np.flatnonzero(sizes > 8):
                first, last = cuts[k], cuts[k + 1]
                x, y = _spanning_links(values[first:last], max_distance)
                a.append(node[first + x])
                b.append(node[first + y])
            return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

        for batch in batches:
            if not len(batch):
                continue
            key = batch["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
            if cut:
                yield links(pd.concat([*held, batch[:cut]]))
                held = []
            elif held and held[-1]["key"].iloc[-1] != key[-1]:
                yield links(pd.concat(held))
                held = []
            held.append(batch[cut:])
        if held:
            yield links(pd.concat(held))

    rows = prints.select("node", "fingerprint", keys.alias("key")).repartition("key").sortWithinPartitions("key")
    return rows.mapInPandas(verify, "a long, b long")


def _first_rows(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` with ``first``, the smallest row key of its group."""
    # Equal fingerprints are one node, so exact copies never meet as pairs.
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("row").alias("own")), "fingerprint-nodes")
    links = near_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_distance)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = materialize(nodes.join(groups, "fingerprint"), "linked-fingerprints")
    firsts = materialize(linked.groupBy("component").agg(F.min("own").alias("first")), "first-rows")
    named = linked.join(broadcast_if_small(firsts), "component").select("fingerprint", "first")
    return nodes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits.  Texts that are
    null, empty or blank have fingerprint zero and link like any other.
    Repeated rows appear as often as they came; rows without a ``doc_id`` link
    like any other but name no component.  Other columns are ignored.
    """
    prints = materialize(with_fingerprints(docs, shingle), "fingerprints")
    return prints.join(_first_rows(prints, max_distance), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Documents without near duplicates: of each group exactly one row stays, one with the smallest ``doc_id``.

    Texts stay where they are, except those of chosen rows that came repeatedly.
    """
    prints = materialize(with_fingerprints(docs, shingle), "fingerprints")
    rows = prints.join(_first_rows(prints, max_distance), "fingerprint")
    counts = rows.groupBy("row").agg(F.count("*").alias("n"), F.first(F.col("row") == F.col("first")).alias("chosen"))
    dropped = materialize(counts.where("not chosen or n > 1").select("row", "chosen"), "near-duplicates")
    repeated = dropped.where("chosen").select("row")
    keyed = docs.select(whole_row(docs).alias("doc"), row_key().alias("row"))
    single = keyed.join(broadcast_if_small(dropped.select("row")), "row", "left_anti").select("doc")
    # Rows of one id and text can differ elsewhere; the hash makes the choice repeatable.
    one = keyed.join(broadcast_if_small(repeated), "row", "left_semi").groupBy("row").agg(F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc"))
    return single.unionAll(one.select("doc")).select("doc.*")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, folder))
