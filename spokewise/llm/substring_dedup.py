"""Removing long passages that an earlier document has already.

A passage is any string of ``length`` bytes that also starts in a document with
a smaller id. Repeats are read off a Burrows-Wheeler transform: breadth-first
backward extension yields the common prefixes of neighbouring suffixes by
increasing value, and stops at ``length``; suffixes with no boundary between
them by then start with the same passage.

To spread this over tasks, every string of ``length`` bytes is sent where the
smallest hash of the short strings inside it says, so equal strings meet. Runs
of neighbouring strings mostly have that hash in common and travel as one
fragment. Fragments whose hash no other document has are not sent at all, and
a block of documents sends equal fragments once, so that a passage which all
documents share is no more work than one that two share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, rows_by_key, ships_with_tasks, sized, text_or_empty, written
from .ngram_lm import ANSWERS, ASKED, _answer, _asked, _powers, packed, unpacked

ships_with_tasks(__name__)

LENGTH = 50
SEED_BYTES = 20
BLOCK_BYTES = 12 << 20
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max

BLOCKS = "block long, ids array<long>, sizes binary, data binary"
PIECES = "segment int, block long, keys binary, lengths binary, owners binary, data binary"
FOUND = "segment int, block long, counts binary"


class _Hashes:
    """64-bit hashes of any substrings of ``data``, from running sums."""

    def __init__(self, data: np.ndarray, powers: tuple[np.ndarray, np.ndarray] | None = None):
        up, self.down = powers or _both_powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    @staticmethod
    def _mixed(found: np.ndarray) -> np.ndarray:
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found

    def of(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[start + size] - self.sums[start]) * self.down[start])

    def all(self, size: int) -> np.ndarray:
        """Of the strings of one size at every place."""
        found = self.sums[size:] - self.sums[:-size]
        found *= self.down[:len(found)]
        return self._mixed(found)


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n + 1)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    n, reach = len(text), 8
    key = text.astype(np.uint64)
    for step in (1, 2, 4):
        key = (key << np.uint64(8 * step)) | np.append(key[step:], np.zeros(min(step, n), np.uint64))
    while True:
        order = np.argsort(key)
        ranked = key[order]
        fresh = np.append(False, ranked[1:] != ranked[:-1]) if n else np.zeros(0, bool)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(fresh).astype(np.uint64)
        if reach >= depth or fresh.sum() == n - 1:
            return order
        key = rank * np.uint64(n + 1) + np.append(rank[reach:] + np.uint64(1), np.zeros(min(reach, n), np.uint64))
        reach *= 2


def repeated_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order, and for each the number of its group of equal first ``length`` bytes.

    Works on the transform alone: if c precedes two suffixes and none between
    them, then the suffixes one byte longer are neighbours, and their common
    prefix is one more than the shortest between the two. So the boundaries at
    prefixes of one length give those of the next.
    """
    order = suffix_order(text, length)
    before = text[order - 1]
    at = np.argsort(before, kind="stable")
    boundary = np.append(True, before[at][1:] != before[at][:-1])
    fresh, waiting = boundary, np.flatnonzero(~boundary)
    for _ in range(length - 1):
        passed = np.cumsum(fresh, dtype=np.int32)
        split = passed[at[waiting]] != passed[at[waiting - 1]]
        if not split.any():
            break
        fresh = np.zeros(len(text), bool)
        fresh[waiting[split]] = True
        boundary = boundary | fresh
        waiting = waiting[~split]
    return order, np.cumsum(boundary) - 1


def _joined(rows: list[dict]) -> np.ndarray:
    """The answers for a block's keys, in their order, as one column."""
    rows = sorted(rows, key=lambda r: r["segment"])
    return np.concatenate([np.empty(0, np.int64), *[unpacked(r["counts"]) for r in rows]])[:, None]


class _Block:
    """A block of documents and its fragments."""

    def __init__(self, row: dict, length: int):
        self.length, self.sizes = length, unpacked(row["sizes"])
        self.ids = row["ids"]
        self.order = np.array([_LAST if i is None else i for i in self.ids], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        self.ends = np.cumsum(self.sizes)
        starts, keys, counts, hashes = [], [], [], []
        docs = np.searchsorted(self.ends, np.arange(0, len(self.data), 2 << 20), side="right")
        edges = np.unique(np.append(self.ends[np.unique(docs)] if len(self.data) else [], [0, len(self.data)])).astype(int)
        self.powers = _both_powers(int(np.diff(edges).max(initial=0)))
        for a, b in zip(edges, edges[1:]):
            for out, more in zip((starts, keys, counts, hashes), self._fragments(a, b)):
                out.append(more)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.start, self.key = join(starts, np.int64), join(keys, np.uint64)
        self.count, self.hash = join(counts, np.int64), join(hashes, np.uint64)
        self.doc = np.searchsorted(self.ends, self.start, side="right")

    def _fragments(self, a: int, b: int):
        """Start, smallest hash, number of strings and own hash of the fragments from ``a`` to ``b``."""
        data, span = self.data[a:b], self.length - SEED_BYTES + 1
        n = len(data) - self.length + 1
        if n <= 0:
            return [np.zeros(0, k) for k in (np.int64, np.uint64, np.int64, np.uint64)]
        hashes = _Hashes(data, self.powers)
        least = hashes.all(SEED_BYTES)
        reach = 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        inside = np.ones(n, bool)  # strings that do not cross into the next document
        ends = self.ends[(self.ends > a) & (self.ends < b)] - a
        cross = np.zeros(n + 1, np.int64)
        np.add.at(cross, np.clip(ends - self.length + 1, 0, n), 1)
        np.add.at(cross, np.clip(ends, 0, n), -1)
        inside = np.cumsum(cross[:-1]) == 0
        new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
        new[ends[ends < n]] = True
        first = np.flatnonzero(new)
        new |= (np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))) % span == 0
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, n))
        start, count = start[inside[start]], count[inside[start]]
        # Smallest hashes crowd near zero; mixed once more, they spread evenly over the segments.
        return start + a, hashes._mixed(least[start]), count, hashes.of(start, count + self.length - 1)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct smallest hashes, and how many documents have each."""
        order = np.lexsort((self.doc, self.key))
        key, doc = self.key[order], self.doc[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[:len(key)]
        return np.unique(key[fresh], return_counts=True)

    def shared(self, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fragments that may repeat: their places, one place for each distinct one, and which that is."""
        common = np.unique(self.key)[answer[:, 0] >> 1 > 1]
        at = np.flatnonzero(np.isin(self.key, common))
        order = np.lexsort((self.hash[at], self.key[at]))
        at = at[order]
        fresh = np.append(True, (self.hash[at][1:] != self.hash[at][:-1]) | (self.key[at][1:] != self.key[at][:-1]))[:len(at)]
        return at, at[fresh], np.cumsum(fresh) - 1


def _pick(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The strings at ``start``, one after the other."""
    ends = np.cumsum(size)
    return data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


def _least_owner(data: np.ndarray, size: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in the fragments, the smallest owner of a fragment that has it."""
    # Zero closes each fragment; UTF-8 has no byte 255, so all others fit one higher.
    closed, inside = np.zeros(len(data) + len(size), np.uint8), np.ones(len(data) + len(size), bool)
    ends = np.cumsum(size + 1)
    inside[ends - 1] = False
    closed[inside] = data + 1
    order, group = repeated_prefixes(closed, length)
    strings = size - length + 1
    whole = _pick(np.arange(len(closed)), ends - size - 1, strings)
    own = np.full(len(closed), _LAST)
    own[whole] = np.repeat(owner, strings)
    least = np.minimum.reduceat(own[order], np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    of = np.empty(len(closed), np.int64)
    of[order] = least[group]
    return of[whole]


def _repeats(length: int):
    """For every string of every fragment of a segment, the smallest id of a document that has it."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        size = np.concatenate([unpacked(r["lengths"]) for r in rows])
        owner = np.concatenate([unpacked(r["owners"]) for r in rows])
        data = np.frombuffer(b"".join(zstandard.decompress(r["data"]) for r in rows), np.uint8)
        key = np.concatenate([np.cumsum(unpacked(r["keys"], np.uint64), dtype=np.uint64) for r in rows])
        start = np.cumsum(size) - size
        _, one, same = np.unique(_Hashes(data).of(start, size), return_index=True, return_inverse=True)
        least = np.full(len(one), _LAST)
        np.minimum.at(least, same, owner)
        strings = size[one] - length + 1
        begin = np.cumsum(strings) - strings
        of = np.repeat(least, strings)
        # Equal strings have one key, so a fragment that is alone with its key has nothing to be compared with.
        _, kin, many = np.unique(key[one], return_inverse=True, return_counts=True)
        several = np.flatnonzero(many[kin] > 1)
        if len(several):
            places = _pick(np.arange(len(of)), begin[several], strings[several])
            of[places] = _least_owner(_pick(data, start[one[several]], size[one[several]]), size[one[several]],
                                      least[several], length)
        answers, edges = [], np.cumsum([0, *[len(unpacked(r["lengths"])) for r in rows]])
        for r, a, b in zip(rows, edges, edges[1:]):
            n = size[a:b] - length + 1
            answers.append({"segment": r["segment"], "block": r["block"],
                            "counts": packed(_pick(of, begin[same[a:b]], n))})
        return pa.Table.from_pylist(answers, pa.schema([("segment", pa.int32()), ("block", pa.int64()),
                                                        ("counts", pa.binary())]))

    return run


def covered(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its bytes, and what repeats from documents with smaller ids.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``spans`` (start and end of each run in bytes).
    A null text is empty. Null ids count as larger than all others, and rows
    with one id do not remove each other's text. Equal texts are found by
    SHA-256 first and handled as one.
    """
    text = text_or_empty(text_col)
    light = written(docs.select(F.col(id_col).cast("long").alias("_doc"), *row_key(id_col, text_col),
                                F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_text")))
    copied = written(light.groupBy("_text").agg(F.min(F.struct(F.coalesce("_doc", F.lit(_LAST).cast("long")).alias("d"),
                                                               "_id", "_hash")).alias("first"),
                                                F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    later = written(light.join(sized(copied), "_text").where("_id != first._id or _hash != first._hash")
                    .select("_id", "_hash").distinct())

    def gather(batches):
        part, made, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()),
                            ("data", pa.binary())])
        row = lambda: pa.RecordBatch.from_pylist([{
            "block": (part << 32) + made, "ids": ids, "sizes": packed(np.array([len(t) for t in texts], np.int64)),
            "data": zstandard.compress(b"".join(texts), 1)}], schema)
        for batch in batches:
            for doc, one in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc)
                texts.append(one.encode())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield row()
                    ids, texts, size, made = [], [], 0, made + 1
        if ids:
            yield row()

    blocks = written(rows_by_key(docs, later, "left_anti", id_col, text_col)
                     .select(F.col(id_col).cast("long"), text).mapInArrow(gather, BLOCKS))
    segments = max(1, 4 * blocks.count())
    asked = pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    pieces = pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("lengths", pa.binary()),
                        ("owners", pa.binary()), ("data", pa.binary())])

    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, counts = _Block(row, length).keys()
                yield pa.RecordBatch.from_pylist(_asked(row["block"], keys, [counts], segments), asked)

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return pieces.empty_table()
        row = rows.to_pylist()[0]
        block = _Block(row, length)
        at, one, which = block.shared(_joined(answers.to_pylist()))
        owner = np.full(len(one), _LAST)
        np.minimum.at(owner, which, block.order[block.doc[at]])
        edges = np.searchsorted((block.key[one] >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32),
                                np.arange(segments + 1))
        size = block.count[one] + length - 1
        return pa.Table.from_pylist([
            {"segment": i, "block": row["block"], "keys": packed(np.diff(block.key[one[a:b]], prepend=np.uint64(0))),
             "lengths": packed(size[a:b]), "owners": packed(owner[a:b]),
             "data": zstandard.compress(_pick(block.data, block.start[one[a:b]], size[a:b]).tobytes(), 1)}
            for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], pieces)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, found = _Block(rows.to_pylist()[0], length), answers.to_pylist()
        gone = np.zeros(len(block.data) + 1, np.int32)
        if replies := sorted((r for r in found if r["kind"] == "owner"), key=lambda r: r["segment"]):
            at, one, which = block.shared(_joined([r for r in found if r["kind"] == "shared"]))
            least = np.concatenate([unpacked(r["counts"]) for r in replies])
            n = block.count[one]
            theirs = _pick(least, (np.cumsum(n) - n)[which], block.count[at])
            places = _pick(np.arange(len(block.data)), block.start[at], block.count[at])
            places = places[theirs < np.repeat(block.order[block.doc[at]], block.count[at])]
            np.add.at(gone, places, 1)
            np.add.at(gone, places + length, -1)
        gone = np.cumsum(gone[:-1]) > 0
        out = []
        for doc, a, b in zip(block.ids, block.ends - block.sizes, block.ends):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            out.append({"_text": hashlib.sha256(block.data[a:b]).hexdigest(), "n_removed": int(own.sum()),
                        "kept_sha256": hashlib.sha256(block.data[a:b][~own]).hexdigest(),
                        "spans": [{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])]})
        return pa.Table.from_pylist(out, pa.schema([
            ("_text", pa.string()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    shared = written(blocks.mapInArrow(ask, ASKED).groupBy("segment").applyInArrow(_answer(1), ANSWERS)).drop("totals")
    owners = written(blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, PIECES)
                     .groupBy("segment").applyInArrow(_repeats(length), FOUND))
    answers = shared.withColumn("kind", F.lit("shared")).unionByName(owners.withColumn("kind", F.lit("owner")))
    done = written(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, "_text string, n_removed long, kept_sha256 string, spans array<struct<start:long,end:long>>")
        .dropDuplicates(["_text"]))

    rows = light.join(done, "_text").join(sized(copied), "_text", "left")
    copy = F.coalesce((F.coalesce("_doc", F.lit(_LAST).cast("long")) != F.col("first.d")) & (F.col("n_bytes") >= length),
                      F.lit(False))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return rows.select(
        F.col("_doc").alias(id_col), "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        F.when(copy, everything).otherwise(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes stay only where they came first."""
    return covered(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("spans")
