"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

Conversations are sorted by their turns and cut into ranges. A range is a
matrix with one row per conversation and the ids of its turns in columns,
padded to one width. Sorted, a node of the trie starts wherever a row differs
from the one above in this column or an earlier one, so each depth is one pass
over the matrix. Only nodes on the first and the last row of a range can go on
in its neighbours. Their parts are put together afterwards; all other nodes are
finished at once. So a first turn, or a whole conversation, that a third of all
rows have is counted by many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import ships_with_tasks, sized, written

ships_with_tasks(__name__)

#: Turns in a range, on average.
RANGE_TURNS = 400_000
#: Columns of one matrix. Longer conversations go on in a further, shorter one.
WIDTH = 16

_PAD = np.iinfo(np.int64).min
_NOBODY = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
#: A row is a node, or the edges of a range. ``key`` is set for a node that neighbours may share; such a
#: node brings its ending conversations along. ``parent_key`` is set if the parent is one of these.
PART = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key binary, parent_key binary, ends binary, "
        "first array<long>, last array<long>, sizes array<long>")
_PART = pa.schema([*[(c, pa.int64()) for c in NODE[:-1]], ("ends_sha256", pa.string()),
                   *[(c, pa.binary()) for c in ("key", "parent_key", "ends")],
                   *[(c, pa.list_(pa.int64())) for c in ("first", "last", "sizes")]])
AGAIN = "key binary, n_children long, n_leaves long, saved_tokens long"
_AGAIN = pa.schema([("key", pa.binary()), *[(c, pa.int64()) for c in SUMS[1:]]])
DIGEST = "key binary, ends_sha256 string"
_DIGEST = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])


def conversations_of(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of role and text.

    Turns are ordered by ``turn``, null first, then by role and text, so
    repeated turns stay and their order is defined. A null role or text is an
    empty one. Conversations are held whole, one in a row.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.groupBy(id_col).agg(F.sort_array(F.collect_list(said)).alias("_said")).select(
        id_col, F.transform("_said", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _keys(ids: np.ndarray) -> list[bytes]:
    """A key for the start of a conversation and every further turn, from its turn ids."""
    seen = hashlib.blake2b(digest_size=16)
    out = [seen.digest()]
    for pair in np.ascontiguousarray(ids).reshape(-1, 2):
        seen.update(pair.tobytes())
        out.append(seen.digest())
    return out


class _Range:
    """The trie of one range of conversations, as arrays over its nodes, parents before children."""

    def __init__(self, convs: np.ndarray, offsets: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        """``offsets`` cut ``sizes`` by conversation; ``ids`` has two numbers for each turn."""
        order = np.argsort(convs, kind="stable")
        self.convs, self.starts, self.lengths = convs[order], offsets[:-1][order], np.diff(offsets)[order]
        self.ids, self.sizes = ids.reshape(-1, 2), sizes
        self.row, self.parent, self.bytes = [np.zeros(1, np.int64)], [np.full(1, -1)], [np.zeros(1, np.int64)]
        self.n_convs, self.smallest = [np.array([len(convs)])], [self.convs[:1]]
        self.levels, self.end = [0, 1], np.zeros(len(convs), np.int64)
        alive, node = np.arange(len(convs)), np.zeros(len(convs), np.int64)
        for depth in range(0, int(self.lengths.max()), WIDTH):
            longer = self.lengths[alive] > depth
            alive, node = self._columns(alive[longer], node[longer], depth)
        for name in ("row", "parent", "bytes", "n_convs", "smallest"):
            setattr(self, name, np.concatenate(getattr(self, name)))

    def _columns(self, rows: np.ndarray, node: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Adds the nodes of the next `WIDTH` turns; returns the rows in order with the last node of each."""
        left = np.minimum(self.lengths[rows] - depth, WIDTH)
        held = np.arange(WIDTH) < left[:, None]
        at = np.where(held, self.starts[rows][:, None] + depth + np.arange(WIDTH), 0)
        matrix = np.where(held[:, :, None], self.ids[at], _PAD)
        order = np.lexsort([*matrix.reshape(len(rows), -1).T[::-1], node])
        rows, node, held, matrix = rows[order], node[order], held[order], matrix[order]
        changed = np.ones(held.shape, bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2) | (held[1:] != held[:-1])
        changed[1:, 0] |= node[1:] != node[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        for k in range(int(left.max())):
            members = np.flatnonzero(held[:, k])
            new = changed[members, k]
            starts = np.flatnonzero(new)
            first = rows[members[starts]]
            self.row.append(first)
            self.parent.append(node[members[starts]])
            self.bytes.append(self.sizes[self.starts[first] + depth + k])
            self.n_convs.append(np.diff(starts, append=len(members)))
            self.smallest.append(np.minimum.reduceat(self.convs[rows[members]], starts))
            node[members] = self.levels[-1] + np.cumsum(new) - 1
            self.levels.append(self.levels[-1] + len(starts))
            self.end[rows[members]] = node[members]
        return rows, node

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves and saved bytes of every node, the last two over all below it."""
        children = np.bincount(self.parent[1:], minlength=len(self.parent))
        leaves, saved = (children == 0).astype(np.int64), (self.n_convs - 1) * self.bytes
        for a, b in reversed(list(zip(self.levels[1:], self.levels[2:]))):
            np.add.at(leaves, self.parent[a:b], leaves[a:b])
            np.add.at(saved, self.parent[a:b], saved[a:b])
        return children, leaves, saved

    def ends(self) -> dict[int, bytes]:
        """The ids of the conversations that end at a node, ascending and joined by commas."""
        order = np.argsort(self.end, kind="stable")
        nodes, starts = np.unique(self.end[order], return_index=True)
        texts = [b"%d" % c for c in self.convs[order].tolist()]
        return {n: b",".join(texts[a:b]) for n, a, b in zip(nodes.tolist(), starts, [*starts[1:], len(texts)])}

    def edge(self, last: bool, ends: dict[int, bytes]) -> list[int]:
        """The nodes from the root to the end of the first or the last row."""
        child = np.full(len(self.parent), -1)
        step = 1 if last else -1
        child[self.parent[1:][::step]] = np.arange(1, len(self.parent))[::step]
        path = [0]
        while child[path[-1]] >= 0 and (last or path[-1] not in ends):
            path.append(int(child[path[-1]]))
        return path

    def prefix(self, path: list[int]) -> slice:
        start = self.starts[self.row[path[-1]]]
        return slice(start, start + len(path) - 1)


def _range_parts(batches):
    """The nodes of one range, and its edges."""
    convs, counts, ids, sizes = [], [np.zeros(1, np.int64)], [], []
    for batch in batches:
        convs.append(batch.column(0).to_numpy())
        counts.append(batch.column(2).value_lengths().to_numpy())
        ids.append(batch.column(1).flatten().to_numpy())
        sizes.append(batch.column(2).flatten().to_numpy())
    if not sum(map(len, convs)):
        return
    trie = _Range(np.concatenate(convs), np.cumsum(np.concatenate(counts)), np.concatenate(ids), np.concatenate(sizes))
    ends = trie.ends()
    (children, leaves, saved), paths = trie.totals(), [trie.edge(last, ends) for last in (False, True)]
    keys = {n: key for path in paths for n, key in zip(path, _keys(trie.ids[trie.prefix(path)]))}
    n, depth = len(trie.parent), np.repeat(np.arange(len(trie.levels) - 1), np.diff(trie.levels))
    digests, shared, above, carried = [_NOBODY] * n, [None] * n, [None] * n, [None] * n
    for node, joined in ends.items():
        digests[node] = hashlib.sha256(joined).hexdigest()
    for node, key in keys.items():
        shared[node], carried[node] = key, ends.get(node, b"")
    for node in np.flatnonzero(np.isin(trie.parent, list(keys))).tolist():
        above[node] = keys[int(trie.parent[node])]
    parent = pa.array(trie.smallest[trie.parent], mask=trie.parent < 0)
    columns = [trie.smallest, depth, parent, trie.n_convs, children, leaves, saved, digests, shared, above, carried]
    yield from pa.Table.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _PART)] + [pa.nulls(n, f.type) for f in list(_PART)[-3:]],
        schema=_PART).to_batches(10_000)
    first, last = (trie.prefix(path) for path in paths)
    yield pa.RecordBatch.from_pylist([{
        "conv_id": int(trie.convs[trie.end == paths[0][-1]][0]), "first": trie.ids[first].reshape(-1),
        "last": trie.ids[last].reshape(-1), "sizes": trie.sizes[last]}], _PART)


def _twice_counted(batches):
    """For ranges that begin as the one before ended: what their shared nodes and those above count once too often."""
    for batch in batches:
        for row in batch.to_pylist():
            last, first = (np.array(row[c], np.int64).reshape(-1, 2) for c in ("last", "first"))
            n = min(len(last), len(first))
            differs = np.flatnonzero((last[:n] != first[:n]).any(axis=1))
            common = int(differs[0]) if len(differs) else n
            # Each part of a node leaves out one conversation of its own, but only one is stored in full.
            more = np.zeros(common + 1, np.int64)
            more[:common] = np.cumsum(np.array(row["sizes"][:common], np.int64)[::-1])[::-1]
            more[1:] = more[:-1].copy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(_keys(last[:common]), pa.binary()), pa.array([-1] * common + [0], pa.int64()),
                 pa.array([-int(common == len(last))] * (common + 1), pa.int64()), pa.array(more)], schema=_AGAIN)


def _joined_digests(batches):
    """One SHA-256 per key over its parts, which come in order, one after another; no key is held whole."""
    now, digest, empty = None, None, True
    for batch in batches:
        done = []
        for key, part in zip(*(c.to_pylist() for c in batch.columns)):
            if key != now:
                if now is not None:
                    done.append({"key": now, "ends_sha256": digest.hexdigest()})
                now, digest, empty = key, hashlib.sha256(), True
            if part:
                digest.update(part if empty else b"," + part)
                empty = False
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if now is not None:
        yield pa.RecordBatch.from_pylist([{"key": now, "ends_sha256": digest.hexdigest()}], _DIGEST)


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns",
                range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    ``conversations`` has distinct ids, not null, and arrays of role and text,
    as `conversations_of` returns them; an empty or null array is a
    conversation without turns. A node's members are the conversations that
    begin with it. Returns per node its smallest member (``conv_id``), depth,
    the smallest member of its parent, the numbers of members, of children and
    of childless nodes in its subtree, the bytes of text that are saved in its
    subtree by storing a shared turn once, and the SHA-256 of the ids of the
    conversations that end there, ascending and joined by commas. No
    conversations have no nodes. A task holds one range: the ids and text sizes of its turns.
    """
    told = F.coalesce(turns_col, F.array().cast("array<struct<role:string,text:string>>"))
    # Two hashes of 64 bits name a turn.
    names = F.transform("t", lambda t: F.array(F.xxhash64(t["role"], t["text"]), F.xxhash64(F.lit(1), t["text"], t["role"])))
    paths = written(conversations.select(F.col(id_col).cast("long").alias("conv_id"), told.alias("t")).select(
        "conv_id", F.flatten(names).alias("ids"),
        F.transform("t", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes")))
    size = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parts = written(paths.repartitionByRange(size // range_turns + 1, "ids", "conv_id").mapInArrow(_range_parts, PART))

    edges = parts.where("first is not null")
    before = Window.orderBy("first", "conv_id")
    again = (edges.select("first", *[F.lag(c).over(before).alias(c) for c in ("last", "sizes")])
             .where("last is not null").mapInArrow(_twice_counted, AGAIN))
    shared = parts.where("key is not null")
    first_end = F.substring_index(F.col("ends").cast("string"), ",", 1).try_cast("long")
    digests = (shared.select("key", "ends", first_end.alias("_end")).repartition("key").sortWithinPartitions("key", "_end")
               .select("key", "ends").mapInArrow(_joined_digests, DIGEST))
    whole = written(
        shared.select("key", "conv_id", "depth", "parent_key", *SUMS).unionByName(again, allowMissingColumns=True)
        .unionByName(digests, allowMissingColumns=True)
        .groupBy("key").agg(*[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_key", "ends_sha256")],
                            *[F.sum(c).alias(c) for c in SUMS]))
    finished = parts.where("key is null and first is null").select(*NODE, "parent_key")
    parents = sized(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    return (finished.unionByName(whole.drop("key"), allowMissingColumns=True).join(parents, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")).select(*NODE))
