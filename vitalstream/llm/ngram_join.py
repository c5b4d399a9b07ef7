"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Rare-first prefix filtering.  The n-grams of a document are ordered from
rare to frequent; two documents that are similar enough share at least one
n-gram among the first few of each.  Only those prefixes are joined.  The
length filter drops pairs whose sets differ too much in size, the positional
filter those whose rest after the shared n-gram is too short, and the suffix
filter those whose bitmaps, of some four bits per n-gram, have too little in
common.  What remains is verified once per pair on the whole sets.

Only the groups that the links form are returned, so pairs inside a group
need not all be listed.  A group of many near copies shares its n-grams:
where more than ``DENSE`` documents hold one, each is first compared with the
group's most typical member, and only documents that this leaves outside are
compared with all others.  No link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import components, lean, written
from .words import Words, mix, shingle_sets, slices, sums_per_text, text_bytes

#: N-grams held by more documents than this are compared through a typical member.
DENSE = 16
#: The most frequent n-grams that are counted when ordering; any others rank as rare.
COUNTED = 1 << 20
_WINDOW = 1_000_000


def _sets(batches, width: int) -> Iterator[tuple]:
    """Ids, set hashes, n-grams and their offsets, a few megabytes of text at a time."""
    words = Words()
    for batch in batches:
        data, at = text_bytes(batch.column(1))
        for lo, hi in slices(at):
            grams, ends = shingle_sets(*words(data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]), width)
            yield batch.column(0).slice(lo, hi - lo), sums_per_text(mix(grams), ends), grams, ends


def _unseen(seen: set, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which sets are neither empty nor met before."""
    new = np.zeros(len(keys), bool)
    for i, (k, n) in enumerate(zip(keys.tolist(), sizes.tolist())):
        if n and k not in seen:
            seen.add(k)
            new[i] = True
    return new


def _bitmap(grams: np.ndarray) -> bytes:
    """A bit for each n-gram's last digits, in at least four times as many bits as n-grams."""
    size = 1 << max(6, (4 * len(grams) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[grams & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


def _most_shared(a: bytes, n: int, b: bytes, m: int) -> int:
    """The most n-grams that sets of n and m n-grams with these bitmaps can share.

    The common bits, and the n-grams that fell on a bit taken before.
    """
    a, b = (np.frombuffer(x, np.uint8) for x in (a, b))
    size = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, size), axis=0) for x in (a, b))
    common, own, other = (int(np.bitwise_count(x).sum()) for x in (a & b, a, b))
    return common + min(n - own, m - other)


def _describe(width: int):
    def run(batches):
        seen, held, size = set(), [], 0

        def frequent():
            grams = np.sort(np.concatenate(held))
            edge = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
            many = np.diff(edge) >= 4
            none = pa.nulls(int(many.sum()), pa.int64())
            return pa.record_batch([none, none, none, pa.nulls(len(none), pa.binary()),
                                    pa.array(grams[edge[:-1][many]].view(np.int64)),
                                    pa.array(np.diff(edge)[many])], names=names)

        names = ["id", "n", "key", "bits", "gram", "seen"]
        for ids, keys, grams, ends in _sets(batches, width):
            n = np.diff(ends)
            none = pa.nulls(len(ids), pa.int64())
            bits = [_bitmap(grams[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([ids, pa.array(n), pa.array(keys.view(np.int64)), pa.array(bits, pa.binary()),
                                   none, none], names=names)
            held.append(grams[np.repeat(_unseen(seen, keys, n), n)])
            size += len(held[-1])
            if size > _WINDOW:
                yield frequent()
                seen, held, size = set(), [], 0
        if size:
            yield frequent()
    return lean(run)


def _prefixes(width: int, percent: int, parts: int, frequent):
    """Rare-first prefixes of the distinct sets, packed into one row per part."""
    def run(batches):
        grams_known, counts = frequent.value
        maybe = np.zeros(1 << 22, bool)
        maybe[grams_known >> np.uint64(42)] = True
        seen, held, size = set(), [], 0

        def packed():
            columns = [np.concatenate(c) for c in zip(*held)]
            gram, key, hot = columns[0], columns[1], columns[5]
            part = (np.where(hot, mix(key ^ gram), gram) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part * 2 + hot, kind="stable")
            columns = [c[order] for c in columns[:5]]
            code = (part * 2 + hot)[order]
            edge = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1], [True]]))
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                yield pa.record_batch(
                    [pa.array([code[a] // 2], pa.int64()), pa.array([bool(code[a] % 2)])]
                    + [pa.array([c[a:b].tobytes()], pa.binary()) for c in columns],
                    names=["part", "hot", "gram", "key", "n", "place", "typical"])

        for _, keys, grams, ends in _sets(batches, width):
            n = np.diff(ends)
            new = _unseen(seen, keys, n)
            grams, keys, n = grams[np.repeat(new, n)], keys[new], n[new]
            starts = np.concatenate([[0], np.cumsum(n)])
            count = np.zeros(len(grams), np.int32)
            look = np.flatnonzero(maybe[grams >> np.uint64(42)])
            if len(look):
                at = np.minimum(np.searchsorted(grams_known, grams[look]), len(grams_known) - 1)
                count[look] = np.where(grams_known[at] == grams[look], counts[at], 0)
            rare = count == 0
            length = n - (n * percent + 99) // 100 + 1
            own = np.repeat(np.arange(len(n)), n)
            ranks = np.cumsum(rare)
            base = np.concatenate([[0], ranks])[starts[:-1]]
            place = ranks - base[own] - 1
            pick = rare & (place < length[own])
            n_rare = sums_per_text(rare.astype(np.int64), starts)
            short = np.flatnonzero(n_rare < length)
            for d in short.tolist():
                a, b = starts[d], starts[d + 1]
                rest = np.flatnonzero(~rare[a:b])
                rest = rest[np.lexsort((grams[a:b][rest], count[a:b][rest]))]
                rest = rest[:length[d] - n_rare[d]] + a
                place[rest] = n_rare[d] + np.arange(len(rest))
                pick[rest] = True
            typical = sums_per_text(count.astype(np.float64), starts) / np.maximum(n, 1)
            at = np.flatnonzero(pick)
            held.append((grams[at], keys[own[at]], n[own[at]].astype(np.int32),
                         place[at].astype(np.int32), typical[own[at]].astype(np.float32), ~rare[at]))
            size += len(at)
            if size > _WINDOW:
                yield from packed()
                seen, held, size = set(), [], 0
        if size:
            yield from packed()
    return lean(run)


def _may_link(n, m, shared, percent: int):
    """Can sets of n and m n-grams with at most ``shared`` in common be similar enough?"""
    return (100 + percent) * shared >= percent * (n + m)


def _meet(percent: int):
    """Pairs of sets that share a rare n-gram; rows of n-grams that many sets share."""
    kinds = (np.uint64, np.uint64, np.int32, np.int32, np.float32)
    names = ["gram", "a", "n", "place", "typical", "b"]

    def rows(columns, b=None):
        gram, key, n, place, typical = columns
        none = pa.nulls(len(key), pa.int64())
        return pa.record_batch([
            pa.array(gram.view(np.int64)), pa.array(key.view(np.int64)), pa.array(n),
            pa.array(place), pa.array(typical), none if b is None else pa.array(b.view(np.int64))],
            names=names)

    def run(batches):
        cold: dict[int, list] = {}
        for batch in batches:
            for r in batch.to_pylist():
                columns = [np.frombuffer(r[c], k) for c, k in
                           zip(("gram", "key", "n", "place", "typical"), kinds)]
                if r["hot"]:
                    yield rows(columns)
                else:
                    cold.setdefault(r["part"], []).append(columns)
        while cold:
            columns = [np.concatenate(c) for c in zip(*cold.popitem()[1])]
            order = np.argsort(columns[0])
            gram = columns[0][order]
            same = gram[1:] == gram[:-1]
            order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            gram, key, n, place, typical = (c[order] for c in columns)
            order = np.lexsort((key, gram))
            gram, key, n, place, typical = (c[order] for c in (gram, key, n, place, typical))
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])
            gram, key, n, place, typical = (c[new] for c in (gram, key, n, place, typical))
            if not len(gram):
                continue
            edge = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1], [True]]))
            run_length = np.repeat(np.diff(edge), np.diff(edge))
            dense = run_length > DENSE
            if dense.any():
                yield rows([c[dense] for c in (gram, key, n, place, typical)])
            gram, key, n, place = (c[~dense] for c in (gram, key, n, place))
            found = []
            for gap in range(1, DENSE):
                i = np.flatnonzero(gram[gap:] == gram[:-gap]) if gap < len(gram) else []
                if not len(i):
                    break
                j = i + gap
                ok = _may_link(n[i].astype(np.int64), n[j],
                               np.minimum(n[i] - place[i], n[j] - place[j]), percent)
                found.append(np.stack([key[i[ok]], key[j[ok]]], 1))
            pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)
            none = np.zeros(len(pairs), np.int32)
            if len(pairs):
                yield rows([np.zeros(len(pairs), np.uint64), pairs[:, 0].copy(), none, none,
                            none.astype(np.float32)], pairs[:, 1].copy())
    return lean(run)


def _may_be_close(percent: int):
    """The pairs whose bitmaps allow them to be similar enough."""
    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("bits_a", "n_a", "bits_b", "n_b")))
            kept = [_may_link(n, m, _most_shared(a, n, b, m), percent) for a, n, b, m in rows]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return lean(run)


def _marked_sets(width: int, marks):
    """The sets of the documents marked in a bitmap."""
    def run(batches):
        marked = np.unpackbits(np.frombuffer(marks.value, np.uint8), bitorder="little").view(bool)

        def chosen():
            for batch in batches:
                yield batch.filter(pa.array(marked[batch.column(2).to_numpy() - 1]))

        for ids, keys, grams, ends in _sets(chosen(), width):
            yield pa.record_batch([
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))],
                names=["key", "grams"])
    return lean(run)


_MARKS = 1 << 26
_MARK = f"pmod(xxhash64(id), {_MARKS}) + 1"


def _sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The pairs with the table's columns for either side, named with ``_a`` and ``_b``."""
    for side in "ab":
        own = table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))
        pairs = pairs.join(own, F.col(side) == F.col(f"key_{side}"))
    return pairs


def _similar_enough(pairs: DataFrame, texts: DataFrame, classes: DataFrame, width: int, percent: int
                    ) -> DataFrame:
    """The pairs ``a, b`` of set hashes whose sets are similar enough.

    The suffix filter comes first and needs only each set's bitmap.
    The documents of the pairs left are read again: a bitmap of 8 MB, whatever
    the input, marks them; a document marked by chance changes no result.
    """
    pairs = written(_sides(pairs, classes.select("key", "n", "bits"))
                    .mapInArrow(_may_be_close(percent), "a bigint, b bigint"), "ngram-pairs")
    spark = pairs.sparkSession
    ends = pairs.select("a").unionAll(pairs.select(F.col("b").alias("a"))).distinct()
    blocks = (ends.join(classes, ends.a == classes.key).selectExpr(f"{_MARK} AS mark")
              .groupBy(F.expr("bitmap_bucket_number(mark)").alias("block"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(mark))").alias("bits")).collect())
    marks = np.zeros(_MARKS // 8, np.uint8)
    for r in blocks:
        marks[(r.block - 1) * len(r.bits):r.block * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    sets = texts.where("id IS NOT NULL").selectExpr("id", "text", f"{_MARK} AS mark").mapInArrow(
        _marked_sets(width, spark.sparkContext.broadcast(marks.tobytes())),
        "key bigint, grams array<bigint>")
    return (_sides(pairs, sets).where(f"""{100 + percent} * size(array_intersect(grams_a, grams_b))
                                          >= {percent} * (size(grams_a) + size(grams_b))""")
            .select("a", "b").distinct())


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams with their counts, at most ``COUNTED``, sorted by n-gram."""
    by_size = counts.groupBy(F.floor(F.log2("seen")).alias("p")).count().collect()
    bound, total = 64, 0
    for r in sorted(by_size, key=lambda r: -r.p):
        total += r["count"]
        if total > COUNTED:
            break
        bound = r.p
    rows = counts.where(F.col("seen") >= 2.0 ** bound).toPandas()
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return (np.append(grams[order], np.uint64(2**64 - 1)),
            np.append(np.minimum(rows["seen"].to_numpy(np.int64)[order], 2**31 - 1), 0).astype(np.int32))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``id_col``, ``n_shingles`` (distinct ``width``-word n-grams) and
    ``component_id`` (the smallest id reachable through links), one row per
    input row.  Words are runs without ASCII white space, A-Z read as a-z; a
    text of fewer words is one n-gram.  A null or empty text has no n-grams
    and links with nothing; a row without an id keeps a null id and takes no
    part in naming its group.  Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = written(texts.mapInArrow(
        _describe(width), "id bigint, n bigint, key bigint, bits binary, gram bigint, seen bigint"), "ngram-sets")
    sets = found.where("gram IS NULL").select("id", "n", "key")
    counts = (found.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("seen").alias("seen"))
              .where(F.col("seen") > 2 * DENSE))
    frequent = spark.sparkContext.broadcast(_frequent(counts))
    classes = sets.where("n > 0 AND id IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"))
    described = written(found.where("gram IS NULL").select("id", "key", "n", "bits").join(classes, ["id", "key"])
                        .dropDuplicates(["id", "key"]), "ngram-classes")
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total * (100 - percent) // 100 // 1_500_000
    met = written(
        texts.where("id IS NOT NULL")
        .mapInArrow(_prefixes(width, percent, parts, frequent),
                    "part bigint, hot boolean, gram binary, key binary, n binary, place binary, typical binary")
        .repartition(parts, "part")
        .mapInArrow(_meet(percent), "gram bigint, a bigint, n int, place int, typical float, b bigint"),
        "ngram-candidates")

    shared = met.where("b IS NULL").select("gram", "a", "n", "place", "typical").distinct()
    lead = shared.groupBy("gram").agg(F.max(F.struct("typical", "a", "n", "place")).alias("top"))
    close = (f"{100 + percent} * least(n - place, m - mplace) >= {percent} * (n + m)")
    first = (shared.join(lead, "gram")
             .selectExpr("a", "top.a AS b", "n", "place", "top.n AS m", "top.place AS mplace")
             .where(f"a <> b AND {close}").select("a", "b"))
    pairs = met.where("b IS NOT NULL").select("a", "b").unionAll(first)
    pairs = written(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                    "ngram-pairs")
    links = written(_similar_enough(pairs, texts, described, width, percent), "ngram-links")

    groups = components(links)
    placed = written(shared.join(groups, shared.a == groups.id, "left").select(
        "gram", "a", "n", "place", F.coalesce("component", "a").alias("own")), "ngram-shared")
    main = (placed.groupBy("gram", "own").count()
            .groupBy("gram").agg(F.max_by("own", F.struct("count", "own")).alias("main"),
                                 F.count("*").alias("groups")).where("groups > 1"))
    outside = placed.join(main, "gram").where("own <> main").selectExpr(
        "gram", "a AS b", "n AS m", "place AS mplace", "own AS other")
    rest = (placed.join(outside, "gram").where(f"own <> other AND {close}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    more = _similar_enough(written(rest, "ngram-rest"), texts, described, width, percent)
    groups = components(links.unionAll(more))
    named = classes.join(groups, classes.key == groups.id, "left").select(
        "key", classes.id, F.coalesce("component", "key").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("key", "component_id")
    return (sets.join(named, (sets.key == named.key) & (sets.n > 0), "left")
            .select(sets.id.alias(id_col), sets.n.alias("n_shingles"),
                    F.coalesce("component_id", sets.id).alias("component_id")))
