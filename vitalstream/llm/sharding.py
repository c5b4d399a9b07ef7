"""Cut a table into shards of near-equal bytes with a k-d tree over its metadata.

The tree splits the rows along the metadata dimension in which they spread
widest, at a weighted median, until each leaf holds one shard's bytes.  Rows
that are alike in source, language and length therefore share shards.  The
medians come from histograms that Spark sums over all rows; only histograms
of bounded size reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

_BITS = 31
_BINS = 4096
#: Equal texts that together weigh more than this part of a shard may be spread over shards.
HEAVY = 0.05
#: Rows that one task numbers at a time, on average.
_NUMBERED = 100_000


def _top_bits(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _BITS)


def _lookup(values: dict[int, int]) -> Column:
    """The value that belongs to a row's node."""
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("node")]


def _node(cuts: dict[int, tuple[int, int]], n: int = 1) -> Column:
    """The tree's node that a row falls into; node n has the children 2n and 2n + 1."""
    if n not in cuts:
        return F.lit(n)
    dimension, cut = cuts[n]
    return F.when(F.col("at")[dimension] <= cut, _node(cuts, 2 * n)).otherwise(_node(cuts, 2 * n + 1))


def _medians(rows: DataFrame, ranges: dict[int, tuple[int, int]], shares: dict[int, float], near: int
             ) -> dict[int, int]:
    """For each node the coordinate ``x`` up to which its rows weigh the wanted share.

    Each pass sums the weights in 4,096 bins of every node's range and goes
    on in the bin that holds the median, until that weighs at most ``near``.
    """
    found, below, target = {}, dict.fromkeys(ranges, 0), {}
    while ranges:
        steps = {n: (high - low) // _BINS + 1 for n, (low, high) in ranges.items()}
        lows = _lookup({n: low for n, (low, _) in ranges.items()})
        highs = _lookup({n: high for n, (_, high) in ranges.items()})
        sums = (rows.where(F.col("node").isin(list(ranges)) & F.col("x").between(lows, highs))
                .withColumns({"low": lows, "step": _lookup(steps)})
                .groupBy("node", F.expr("(x - low) DIV step").alias("bin")).agg(F.sum("size").alias("w")))
        bins: dict[int, dict[int, int]] = {n: {} for n in ranges}
        for r in sums.collect():
            bins[r.node][r.bin] = r.w
        after = {}
        for n, (low, high) in ranges.items():
            target.setdefault(n, sum(bins[n].values()) * shares[n])
            for b in sorted(bins[n]):
                if below[n] + bins[n][b] >= target[n]:
                    break
                below[n] += bins[n][b]
            left, right = low + b * steps[n], min(high, low + (b + 1) * steps[n] - 1)
            if left < right and bins[n][b] > near:
                after[n] = left, right
            else:
                found[n] = right if target[n] - below[n] > bins[n][b] / 2 else left - 1
        ranges = after
    return found


def kd_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
              metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Assign every row to a shard from 0 to ``shards`` - 1 with near-equal bytes.

    A row weighs its text's UTF-8 bytes plus 16; a null text weighs 16.  The
    dimensions are the ``metadata`` columns and the text's length.  Returns
    ``id_col, size, text_crc32, shard, slot``; slots count from 0 within a
    shard without gaps.  Equal texts stay in one shard unless their copies
    together weigh over a twentieth of a shard; those are spread to keep the
    sizes equal.  An empty table gives no rows.
    """
    names = [f"m{i}" for i in range(len(metadata))]
    rows = written(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 16).alias("size"),
        F.crc32(text_col).alias("crc"), F.xxhash64(text_col).alias("same"),
        *(F.col(c).cast("string").alias(m) for c, m in zip(metadata, names))), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    copies = rows.groupBy("same").agg(
        F.count("*").alias("n"), (F.sum("size") <= HEAVY * total / shards).alias("together"),
        *(F.min(m).alias(f"{m}_all") for m in names)).where("n > 1")
    rows = rows.join(copies, "same", "left").withColumn("together", F.coalesce("together", F.lit(True)))
    tie = _top_bits(F.when(F.col("together"), F.col("same")).otherwise(F.xxhash64("id")))
    places = [_top_bits(F.xxhash64(F.when(F.col("together"), F.coalesce(f"{m}_all", m)).otherwise(F.col(m))))
              for m in names] + [F.floor(F.log2("size") * (1 << (_BITS - 6)))]
    at = F.array(*(F.shiftleft(p.cast("bigint"), _BITS) + tie for p in places))
    rows = written(rows.select("id", "size", "crc", at.alias("at")), "shard-places")

    cuts: dict[int, tuple[int, int]] = {}
    split, leaves, spans = {1: (0, shards)}, {}, None
    while split:
        placed = rows.withColumn("node", _node(cuts)).where(F.col("node").isin(list(split)))
        spread = {r.node: [(r[f"low{d}"], r[f"high{d}"]) for d in range(len(places))]
                  for r in placed.groupBy("node").agg(*(
                      f(F.col("at")[d]).alias(f"{name}{d}") for d in range(len(places))
                      for name, f in (("low", F.min), ("high", F.max)))).collect()}
        leaves |= {n: first for n, (first, end) in split.items() if end - first == 1 or n not in spread}
        split = {n: x for n, x in split.items() if n not in leaves}
        if not split:
            break
        spans = spans or [max(1, high - low) for low, high in spread[1]]
        widest = {n: max(range(len(places)), key=lambda d: (spread[n][d][1] - spread[n][d][0]) / spans[d])
                  for n in split}
        medians = _medians(placed.withColumn("x", F.col("at")[_lookup(widest)]),
                           {n: spread[n][d] for n, d in widest.items()},
                           {n: (end - first) // 2 / (end - first) for n, (first, end) in split.items()},
                           total // shards // 1000)
        cuts |= {n: (widest[n], medians[n]) for n in split}
        split = {child: part for n, (first, end) in split.items() for child, part in (
            (2 * n, (first, first + (end - first) // 2)), (2 * n + 1, (first + (end - first) // 2, end)))}

    parts = 1 + rows.count() // shards // _NUMBERED
    placed = rows.withColumn("node", _node(cuts)).select(
        "id", "size", "crc", _lookup(leaves).cast("int").alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    before = placed.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count"))
        .alias("before"))
    order = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "crc"))
    return placed.withColumn("order", order).join(before, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("before") + F.col("order") - 1).alias("slot"))
