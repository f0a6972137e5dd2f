"""Documents whose sets of word n-grams are nearly equal, found exactly.

Two sets with a Jaccard similarity of t or more differ in few members: at most
h of the members of both, where h follows from t and the sizes. Sets are
therefore grouped into bands by size, and within a band hashes cut the
universe of n-grams into segments. With more segments than h, a similar pair
agrees in a whole segment; with half as many, it has a segment that differs in
one member at most, which shows once one of the segment's parts is left out.
For every band the cheaper of the two is taken. Sets that agree with others in
fewer places than a similar pair must are left out. What else agrees is a
candidate, and candidates are compared on their full sets.

Copies are one set from the start. Among candidates that share a segment, each
is compared with one hub, then only with those that changed the hub's members
in a like way and that no link connects it to yet, so that large groups never
become all their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import row_key, rows_by_key, settled, ships_with_tasks, sized, text_or_empty, written
from .ngram_lm import word_hashes

ships_with_tasks(__name__)

_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Signatures that one task sorts at a time.
SIGNATURES_PER_TASK = 250_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every text's word n-grams.

    A text of fewer words has its whole sequence as one n-gram, and one without words has none.
    """
    data = [t.encode() for t in texts]
    start, words = word_hashes(b"\n".join(data))
    edges = np.searchsorted(start, np.cumsum([0, *[len(d) + 1 for d in data]]))
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        grams = _mixed(grams) + words[i:i + len(grams)]
    grams, sets = _mixed(grams), []
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
            continue
        short = np.full(min(1, b - a), b - a, np.uint64)
        for word in words[a:b]:
            short = _mixed(short) + word
        sets.append(short)
    return sets


def band_of(size: int, threshold: float) -> int:
    """Bands grow by 1 / threshold, so similar sets are in one band or in neighbouring ones."""
    return int(math.log(size) / -math.log(threshold) + 1e-9)


def layout(band: int, threshold: float) -> tuple[int, int, int]:
    """Segments, parts of each segment, and how many segments must tell sets apart.

    One part: whole segments have to agree. More parts: all but one have to.
    The cost is the number of signatures plus what nearly empty signatures
    would bring in unrelated candidates.
    """
    largest = math.ceil(threshold ** -(band + 1)) + 1
    differ = int((1 - threshold) / (1 + threshold) * 2 * largest + 1e-9)
    best = None
    for parts in (1, 3, 4):
        need = differ + 1 if parts == 1 else differ // 2 + 1
        segments = need + (0 if need == 1 else 2 + need // 16)
        members = largest * threshold / segments * (1 if parts == 1 else 1 - 1 / parts)
        cost = segments * parts * (1 + 300 * math.exp(-members))
        if best is None or cost < best[0]:
            best = (cost, segments, parts, need)
    return best[1:]


def _bands(own: int, parity: int | None) -> list[int]:
    """The bands that a set of band ``own`` signs for: its own and the next, or the even or odd one of them."""
    return [b for b in (own, own + 1) if parity is None or b % 2 == parity]


def most_signatures(band: int, threshold: float, parity: int | None = None) -> int:
    """The most signatures that one set of a band has, in all or for even (0) or odd (1) bands."""
    return sum(math.prod(layout(b, threshold)[:2]) for b in _bands(band, parity))


def _edges(members: np.ndarray, cells: int) -> np.ndarray:
    """Where each of so many equal cells of the universe begins in a sorted set, and where the last one ends."""
    return np.searchsorted((members >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32), np.arange(cells + 1))


def fewest_shared(members: np.ndarray, threshold: float, parity: int) -> int:
    """At least so many of a set's `signatures` of one parity are also those of any similar set that signs for the band.

    Similar sets differ in ``differ`` members at most. In a segment with several
    parts, the first of them costs all signatures but one, and the second one that one.
    Segments whose signatures can be empty are not counted on.
    """
    differ = int(len(members) * (1 - threshold) / threshold + 1e-9)
    band, = _bands(band_of(len(members), threshold), parity)
    segments, parts, _ = layout(band, threshold)
    filled = (np.diff(_edges(members, segments * parts)) > 0).reshape(segments, parts).sum(axis=1)
    if parts == 1:
        return max(1, int(filled.sum()) - differ)
    sure = int((filled > 1).sum())
    return max(1, parts * sure - (parts - 1) * differ, 2 * sure - differ)


def signatures(members: np.ndarray, threshold: float, parity: int | None = None) -> np.ndarray:
    """Signatures of one sorted set, at least one of which every similar set shares.

    With ``parity``, those for even (0) or odd (1) bands alone.

    Empty signatures would match unrelated sets. They are left out when enough
    segments are filled, since one of those then has to agree.
    """
    out = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(members), dtype=np.uint64)])
    for band in _bands(band_of(len(members), threshold), parity):
        segments, parts, need = layout(band, threshold)
        cells = segments * parts
        edges = _edges(members, cells)
        part = (sums[edges[1:]] - sums[edges[:-1]]).reshape(segments, parts)
        filled = (edges[1:] > edges[:-1]).reshape(segments, parts)
        if parts == 1:
            found, full = part, filled
        else:
            # The part left out is named by its place, the others by their sum.
            found = part.sum(axis=1, dtype=np.uint64)[:, None] - part
            full = filled.sum(axis=1)[:, None] - filled > 0
        place = np.arange(cells, dtype=np.uint64).reshape(segments, parts) + np.uint64(band << 32)
        found = _mixed(_mixed(found) + _mixed(place + np.uint64(1)))
        out.append((found[full] if full.all(axis=1).sum() >= need else found).reshape(-1))
    return np.concatenate(out).view(np.int64)


def _per_batch(n: int, rows_of, schema: pa.Schema):
    """Apply ``rows_of(columns, sets)`` to runs of about 2 MB of text."""
    def run(batches):
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64) // (2 << 20)
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    *columns, texts = (c.to_pylist() for c in batch.slice(a, b - a).columns)
                    yield pa.RecordBatch.from_arrays(rows_of(columns, ngram_sets(texts, n)), schema=schema)

    return run


def _set_id(members: np.ndarray) -> int:
    return int(_mixed(np.cumsum(_mixed(members), dtype=np.uint64)[-1:] + np.uint64(len(members))).view(np.int64)[0])


def _shared(table: pa.Table) -> pa.Table:
    """Of (signature, set) rows, those whose signature more than one set has."""
    signature, own = table["signature"].to_numpy(), table["set_id"].to_numpy()
    order = np.lexsort((own, signature))
    signature, own = signature[order], own[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (own[1:] != own[:-1])
    signature, own = signature[fresh], own[fresh]
    same = signature[1:] == signature[:-1]
    keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return pa.table({"signature": signature[keep], "set_id": own[keep]})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from written links ``a``, ``b``.

    Every round each node takes the smallest label around it and then that
    label's own label, so paths shrink by half and few rounds suffice.
    """
    both = written(links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a")).distinct())
    labels = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")))
    while True:
        near = labels.select(F.col("node").alias("near"), F.col("component").alias("theirs"))
        least = (both.join(near, "near").groupBy("node").agg(F.min("theirs").alias("least")).join(labels, "node")
                 .select("node", F.least("least", "component").alias("step"), "component"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("jumped"))
        after = written(least.join(jump, "step").select("node", F.least("step", "jumped").alias("component"),
                                                        (F.least("step", "jumped") < F.col("component")).alias("moved")))
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, with the `row_key`.

    Documents link when their sets of word ``n``-grams (A-Z lower-cased) have a
    Jaccard similarity of ``threshold`` or more; ``component_id`` is the
    smallest id that links lead to, the document's own included. Null and
    blank texts link with nothing. Null ids take part, but are no group's
    name unless all of its ids are null. N-grams are compared by 64-bit hash.
    """
    key = row_key(id_col, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("_doc"), *key, text_or_empty(text_col).alias("_text"))

    def describe(columns, sets):
        return [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                pa.array(columns[2], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                *[pa.array([fewest_shared(s, threshold, parity) if len(s) else None for s in sets], pa.int64())
                  for parity in (0, 1)]]

    light = written(rows.mapInArrow(_per_batch(n, describe, pa.schema([
        ("_doc", pa.int64()), ("_id", pa.string()), ("_hash", pa.int64()), ("n_shingles", pa.int64()),
        ("set_id", pa.int64()), ("fewest_0", pa.int64()), ("fewest_1", pa.int64())])),
        "_doc long, _id string, _hash long, n_shingles long, set_id long, fewest_0 long, fewest_1 long"))
    # One row stands for all copies of a set.
    sets = written(light.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("_id", "_hash")).alias("row"), F.max("n_shingles").alias("size"),
        F.max("fewest_0").alias("fewest_0"), F.max("fewest_1").alias("fewest_1")))
    copies = written(light.join(sets.select(F.col("row._id").alias("_id"), F.col("row._hash").alias("_hash")),
                                ["_id", "_hash"], "left_anti").select("_id", "_hash").distinct())

    once = rows_by_key(docs, copies, "left_anti", id_col, text_col).select(text_or_empty(text_col))
    groups = settled(docs.sparkSession, lambda: _groups(docs, once, sets, n, threshold, id_col, text_col))

    named = light.join(sized(groups), light["set_id"] == groups["node"], "left").withColumn(
        "_group", F.coalesce("component", "set_id"))
    names = written(named.where("_group is not null").groupBy("_group").agg(
        F.min("_doc").alias("component_id"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows"))
    return named.join(sized(names), "_group", "left").select(
        F.col("_doc").alias(id_col), "n_shingles", F.coalesce("component_id", "_doc").alias("component_id"), "_id", "_hash")


def _groups(docs: DataFrame, once: DataFrame, sets: DataFrame, n: int, threshold: float, id_col: str,
            text_col: str) -> DataFrame:
    """Components of similar sets; ``once`` has one text of each of the ``sets``."""
    posting = pa.schema([("signature", pa.int64()), ("set_id", pa.int64())])
    # There are few bands, as their sizes grow by a factor.
    band = F.floor(F.ln("size") / F.lit(-math.log(threshold)) + F.lit(1e-9)).cast("int")
    band_sets = {b: count for b, count in sets.groupBy(band).count().collect()}

    def agreeing(parity: int, half: int) -> DataFrame:
        def sign(columns, found):
            signed = [signatures(s, threshold, parity) if len(s) else np.zeros(0, np.int64) for s in found]
            signed = [s[(s < 0) == half] for s in signed]
            ids = [_set_id(s) if len(s) else 0 for s in found]
            return [pa.array(np.concatenate(signed)),
                    pa.array(np.repeat(np.array(ids, np.int64), [len(s) for s in signed]))]

        total = sum(count * most_signatures(b, threshold, parity) for b, count in band_sets.items())
        tasks = max(1, math.ceil(total / 2 / SIGNATURES_PER_TASK))
        return written(once.mapInArrow(_per_batch(n, sign, posting), "signature long, set_id long")
                       .groupBy(F.pmod("signature", F.lit(tasks))).applyInArrow(_shared, "signature long, set_id long"))

    def candidates(parity: int) -> DataFrame:
        return _with_partners(agreeing(parity, 0).union(agreeing(parity, 1)),
                              sets.select("set_id", F.col(f"fewest_{parity}").alias("fewest")))

    # Even and odd bands share no signature, and neither do negative and other ones.
    # One after the other, they need a quarter of the room for the shuffle.
    shared = candidates(0).union(candidates(1))

    # Full sets of the candidates, for the exact comparison.
    wanted = sets.join(shared.select("set_id").distinct(), "set_id", "left_semi").select("row._id", "row._hash")
    full = written(rows_by_key(docs, written(wanted), "left_semi", id_col, text_col).select(text_or_empty(text_col))
                   .mapInArrow(_per_batch(n, lambda _, found: [
                       pa.array([_set_id(s) if len(s) else None for s in found], pa.int64()),
                       pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                       pa.schema([("set_id", pa.int64()), ("members", pa.list_(pa.int64()))])),
                       "set_id long, members array<long>").dropDuplicates(["set_id"]))
    return _linked(shared, full, threshold)


def _with_partners(shared: DataFrame, fewest: DataFrame) -> DataFrame:
    """``shared`` without sets that share fewer signatures than any similar set would have in common with them.

    Most sets that only have a passage in common go here, and so do signatures that one set is left with.
    """
    enough = written(shared.groupBy("set_id").count().join(fewest, "set_id").where("count >= fewest").select("set_id"))
    left = written(shared.join(sized(enough), "set_id", "left_semi"))
    several = left.groupBy("signature").count().where("count > 1").select("signature")
    return written(left.join(several, "signature", "left_semi").select("signature", "set_id"))


def _linked(shared: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Components of the candidates, from exact comparisons.

    Every set is compared with the hub of each of its signatures, the set that
    shares most with others. Two sets x and y differ in what exactly one of
    them changed against their hub. If they changed nothing alike and are
    similar, both are similar to the hub, so they are connected already. Any
    other similar pair shares changes, and enough of them that one is among the
    first few (`_changes`) in any order that both follow. The order is by how
    few sets made a change: variants of one text, each changed in its own way,
    then have their own changes first and never meet in pairs.
    """
    per_cent = round(100 * threshold)
    known = written(shared.join(shared.groupBy("signature").count(), "signature")
                    .groupBy("set_id").agg(F.sum("count").alias("shares")))
    hubs = shared.join(known, "set_id").groupBy("signature").agg(F.max_by("set_id", F.struct("shares", "set_id")).alias("hub"))
    pairs = written(shared.join(hubs, "signature").where("hub != set_id").select(
        F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct())
    compared = written(_changes(_with_members(pairs, full), per_cent))
    links = compared.where("linked").select("a", "b")
    groups = components(links)
    left = written(_first_changes(compared, known))
    low, high = 1, 1
    while True:
        # Go on where sets are not all connected and some that lead were not compared with the rest.
        left = left.drop("node", "component").join(
            groups, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
        open_ = left.groupBy("hub", "change").agg(
            F.min("component").alias("x"), F.max("component").alias("y"), F.count_if("leads").alias("leaders")).where(
            (F.col("x") != F.col("y")) & (F.col("leaders") >= low))
        left = written(left.join(open_.select("hub", "change"), ["hub", "change"], "left_semi"))
        if left.isEmpty():
            return groups
        first = left.where(F.col("leads") & F.col("place").between(low, high)).select(
            "hub", "change", F.col("set_id").alias("a"), F.col("place").alias("_place"), F.col("component").alias("_group"),
            *[F.col(c).alias(f"_{c}") for c in ("at", "changed", "size")])
        # What comes before the first change that two sets share, only one of them changed.
        rest = F.col("changed") - F.col("at") - F.col("_changed") + F.col("_at")
        differ = F.col("at") + F.col("_at") - 2 + F.abs(rest)
        near = (100 + per_cent) * differ <= (100 - per_cent) * (F.col("size") + F.col("_size"))
        pairs = written(left.join(first, ["hub", "change"]).where(
            (F.col("place") > F.col("_place")) & (F.col("component") != F.col("_group")) & near).select(
            F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct())
        found = written(_with_members(pairs, full).where(_similar(per_cent)).select("a", "b"))
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)
        low, high = high + 1, high * 4


def _first_changes(compared: DataFrame, known: DataFrame) -> DataFrame:
    """The sets that share one of their first changes of a hub, those that it leads first by ``place``."""
    several = written(compared.groupBy("a").count().where("count > 1").select("a"))
    changes = compared.join(sized(several), "a", "left_semi").select(
        F.col("a").alias("hub"), F.col("b").alias("set_id"), F.explode("changes").alias("change"))
    numbers = compared.select(F.col("a").alias("hub"), F.col("b").alias("set_id"), "leading", "first", "size", "changed")
    # What one set alone changed comes first and meets nothing, so it only takes up places.
    common = written(changes.groupBy("hub", "change").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"))
    own = Window.partitionBy("hub", "set_id")
    at = F.col("changed") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "change"))
    ranked = written(changes.join(sized(common), ["hub", "change"]).join(numbers, ["hub", "set_id"]).withColumn("at", at).where("at <= first").select(
        "hub", "change", "set_id", "at", "changed", "size", (F.col("at") <= F.col("leading")).alias("leads")))
    met = ranked.groupBy("hub", "change").agg(F.count(F.lit(1)).alias("sets"), F.max("leads").alias("led")).where(
        "sets > 1 and led")
    place = F.row_number().over(Window.partitionBy("hub", "change").orderBy(F.desc("leads"), F.desc("shares"), "set_id"))
    return ranked.join(met.select("hub", "change"), ["hub", "change"]).join(known, "set_id").select(
        "hub", "change", "set_id", "at", "changed", "size", "leads", place.alias("place"))


def _with_members(pairs: DataFrame, full: DataFrame) -> DataFrame:
    return (pairs.join(full.select(F.col("set_id").alias("b"), F.col("members").alias("members_b")), "b")
            .join(full.select(F.col("set_id").alias("a"), F.col("members").alias("members_a")), "a"))


def _similar(per_cent: int) -> Column:
    a, b = F.size("members_a"), F.size("members_b")
    common = F.size(F.array_intersect("members_a", "members_b"))
    return (F.least(a, b) * 100 >= per_cent * F.greatest(a, b)) & (100 * common >= per_cent * (a + b - common))


def _changes(pairs: DataFrame, per_cent: int) -> DataFrame:
    """Every set b against its hub a: ``linked``, its ``changes``, how many of them come ``first`` and are ``leading``.

    Let d be the most members in which b and a similar set can differ. Similar
    sets that share changes share one of the first d + 1 of both. Unless both
    are linked to the hub, it is also one of the first ``leading`` of either the
    linked set or, with none linked, the one with fewer changes. A linked set
    thus needs no changes after those. This holds for every order of the hub's changes.
    """
    a, b, changed = F.col("size_a"), F.col("size_b"), F.size("changes")
    differ = F.floor((100 - per_cent) * b / F.lit(per_cent))
    half = F.ceil(((100 + per_cent) * changed + (100 - per_cent) * (b - a)) / F.lit(2 * (100 + per_cent)))
    found = pairs.select("a", "b", F.size("members_a").alias("size_a"), F.size("members_b").alias("size_b"), F.concat(
        F.array_except("members_b", "members_a"), F.array_except("members_a", "members_b")).alias("changes")).select(
        "*", ((100 + per_cent) * changed <= (100 - per_cent) * (a + b)).alias("linked"))
    leading = F.greatest(F.lit(0), F.when(F.col("linked"), half).otherwise(F.least(half, F.floor(differ / 2) + 1)))
    return found.select("a", "b", "linked", leading.alias("leading"),
                        F.when(F.col("linked"), leading).otherwise(differ + 1).alias("first"), b.alias("size"), changed.alias("changed"), "changes")


def without_near_copies(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest id."""
    groups = similar_groups(docs, n, threshold)
    return rows_by_key(docs, written(groups.where("doc_id != component_id").select("_id", "_hash").distinct()), "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_groups(docs, 3, 0.9).select("doc_id", "n_shingles", "component_id")
