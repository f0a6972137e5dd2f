"""An interpolated modified Kneser-Ney n-gram model of a whole collection.

The model is made of sorted arrays of n-gram hashes with their counts, cut
into segments by hash. No worker ever holds all of it: documents are read in
blocks, each block asks the segments about its own distinct n-grams, a segment
adds up what all blocks have counted, and the answers go back to the blocks.
This is done for the longest n-grams first, as the statistics of shorter ones
follow from them; then the documents are scored. A frequent word is one entry
per block, so no segment has more to do than the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ships_with_tasks, text_or_empty, written

ships_with_tasks(__name__)

#: Words in the longest n-grams, the scored one included.
ORDER = 3
BLOCK_BYTES = 16 << 20
#: Texts are hashed in pieces of about this size, which bounds a task's memory.
HASHED_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_END, _START = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
#: Per n-gram: how often it occurs; the sum of the weights of the n-grams one word longer that continue it, and how many
#: of these weigh 1, 2, 3, 4 and more; its own weight. The longest n-grams and those at the start of a text weigh as
#: often as they occur, others as many distinct words as come before them.
_STATS = 8

BLOCKS = "block long, ids array<long>, held array<boolean>, sizes binary, words binary, tokens binary"
ASKED = "segment int, block long, keys binary, counts binary"
ANSWERS = "segment int, block long, counts binary, totals array<long>"


def packed(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes, like bytes side by side."""
    values = np.ascontiguousarray(values)
    plain = values.view(np.uint8).reshape(-1, values.itemsize)
    # Copied column by column, which is several times faster than a transposed copy.
    turned = np.empty(plain.shape[::-1], np.uint8)
    for k in range(values.itemsize):
        turned[k] = plain[:, k]
    return zstandard.compress(turned.reshape(-1), 1)


def unpacked(data: bytes, dtype=np.int64) -> np.ndarray:
    turned = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    plain = np.empty(turned.shape[::-1], np.uint8)
    for k, column in enumerate(turned):
        plain[:, k] = column
    return plain.view(dtype).reshape(-1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word, A-Z lower-cased; all words at once from running sums."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letters = lower[np.frombuffer(data, np.uint8)]
    space = np.concatenate([[True], (letters == 32) | ((letters >= 9) & (letters <= 13)), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(letters)), out=sums[1:])
    found = (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), len(letters) + 1)[start]
    for _ in range(2):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return start, found ^ (found >> np.uint64(32))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and the tokens per text."""
    start, found = word_hashes(b"\n".join(texts))
    lengths = np.array([len(t) + 1 for t in texts])
    after = np.searchsorted(start, np.cumsum(lengths) - 1)
    return np.insert(found, after, _END), np.diff(after, prepend=0) + 1


def _blocks(block_bytes: int):
    def run(batches):
        part, made = TaskContext.get().partitionId(), 0
        ids, held, hashes, sizes, waiting, size, total = [], [], [], [], [], 0, 0

        def row():
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            return pa.RecordBatch.from_pylist([{
                "block": (part << 32) + made, "ids": ids, "held": held,
                "sizes": packed(np.concatenate(sizes).astype(np.int64)), "words": packed(np.diff(words, prepend=np.uint64(0))),
                "tokens": packed(tokens.astype(np.int32))}], schema)

        schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                            ("sizes", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary())])
        for batch in batches:
            for doc, aside, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc)
                held.append(aside)
                waiting.append(text.encode())
                size += len(waiting[-1]) + 1
                if size >= HASHED_BYTES:
                    for out, more in zip((hashes, sizes), _tokens(waiting)):
                        out.append(more)
                    waiting, total, size = [], total + size, 0
                if total >= block_bytes:
                    yield row()
                    ids, held, hashes, sizes, total, made = [], [], [], [], 0, made + 1
        if waiting:
            for out, more in zip((hashes, sizes), _tokens(waiting)):
                out.append(more)
        if ids:
            yield row()

    return run


class _Block:
    """The n-grams of one block of documents."""

    def __init__(self, row: dict):
        self.ids, self.held, self.sizes = row["ids"], row["held"], unpacked(row["sizes"])
        words = np.cumsum(unpacked(row["words"], np.uint64), dtype=np.uint64)
        self.start = int(np.searchsorted(words, _START))
        self.words = np.insert(words, self.start, _START)
        # Places within a block fit 32 bits.
        tokens = unpacked(row["tokens"], np.int32)
        self.tokens = tokens + (tokens >= self.start)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(tokens), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), self.sizes)
        self.learns = np.repeat(~np.array(self.held, dtype=bool), self.sizes)

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """The value of the token before each token, and ``start`` at the start of a text."""
        out = np.roll(values, 1)
        out[self.starts] = start
        return out

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct n-grams, the token that each first ends at, and the n-gram ending at each token.

        The start of a text counts as one word; where that is too little for an n-gram, there is -1.
        """
        if n == 1:
            return self.words, np.empty(0, np.int32), self.tokens
        words = self.words[self.tokens]
        found = words
        for _ in range(n - 1):
            found = self.before(found, _START) * np.uint64(0x2545F4914F6CDD1D) + words
            found ^= found >> np.uint64(29)
        del words
        rows = np.flatnonzero(self.place >= n - 2).astype(np.int32)
        found = found[rows]
        order = found.argsort()
        found, rows = found[order], rows[order]
        del order
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        ends = np.full(len(self.tokens), -1, np.int32)
        ends[rows] = np.cumsum(new, dtype=np.int32) - 1
        return found[new], rows[new], ends

    def counts(self, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The n-grams and, as one column, how often the model's documents have them."""
        keys, _, ends = self.grams(n)
        learnt = ends[self.learns & (ends >= 0)]
        return keys, [np.bincount(learnt, minlength=len(keys))]

    def stats(self, n: int, weight: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The n-grams and their `_STATS` columns, from the weights of longer ones and whether they are this block's own.

        They are its own if no earlier block answers for them.
        """
        first = self.grams(n + 1)[1]
        keys, _, ends = self.grams(n)
        before, last = self.before(ends, self.start)[first][own], ends[first][own]
        del first
        weight = weight[own]
        # All but the sum of weights count tokens of this block.
        tally = lambda at: np.bincount(at, minlength=len(keys)).astype(np.int32)
        return keys, [
            tally(ends[self.learns & (ends >= 0)]), np.bincount(before, weight, len(keys)).astype(np.int64),
            *[tally(before[weight == k]) for k in (1, 2, 3, 4)], tally(before[weight > 4]),
            tally(last) + tally(ends[self.learns & (self.place == n - 2)])]


def _weights(counts: np.ndarray) -> np.ndarray:
    return counts[7] if len(counts) == _STATS else counts[0] >> 1


def _asked(block: int, keys: np.ndarray, counts: list[np.ndarray], segments: int) -> list[dict]:
    """A block's sorted keys and counts, cut by segment."""
    edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32), np.arange(segments + 1))
    return [{"segment": i, "block": block, "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))),
             "counts": packed(np.concatenate([c[a:b] for c in counts], dtype=np.int64))} for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def _answer(columns: int):
    """Adds up one segment; every block gets the sums for its keys, in its order.

    The first column is doubled, plus one for the one block that answers for the key.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        keys = [np.cumsum(unpacked(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        edges = np.cumsum([0, *map(len, keys)])
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        size = len(found)
        del found
        sums, has = np.empty((columns, size), np.int64), np.zeros(len(at), bool)
        own = [unpacked(r["counts"]).reshape(columns, -1) for r in rows]
        for c in range(columns):
            column = np.concatenate([o[c] for o in own])
            sums[c] = np.bincount(at, column, size)
            has |= column != 0
        del own
        counted = np.flatnonzero(has)
        mine = np.zeros(len(at), np.int64)
        mine[counted[np.unique(at[counted], return_index=True)[1]]] = 1
        totals = []
        if columns == _STATS:
            met = sums[7]
            totals = [sums[0].sum(), (sums[0] > 0).sum(), *sums[2:6].sum(axis=1), met.sum(),
                      *[(met == k).sum() for k in (1, 2, 3, 4)]]
        sums[0] *= 2

        def answer(a: int, b: int) -> bytes:
            counts = sums[:, at[a:b]]
            counts[0] += mine[a:b]
            return packed(counts.reshape(-1))

        return pa.Table.from_pylist([
            {"segment": r["segment"], "block": r["block"], "counts": answer(a, b),
             "totals": [int(t) for t in totals] if not i else []}
            for i, (r, a, b) in enumerate(zip(rows, edges, edges[1:]))],
            pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("counts", pa.binary()),
                       ("totals", pa.list_(pa.int64()))]))

    return run


def _joined(answers: pa.Table, columns: int, take) -> list[np.ndarray]:
    """What a block needs of the answers for its n-grams, in their order.

    ``take`` gets the columns of one segment at a time and returns the few that
    are needed, so all of them are never in memory together.
    """
    counts = answers["counts"]
    parts = [take(np.empty((columns, 0), np.int64))]
    for i in np.argsort(answers["segment"].to_numpy()).tolist():
        parts.append(take(unpacked(counts[i].as_py()).reshape(columns, -1)))
    return [np.concatenate(column) for column in zip(*parts)]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more are lowered by; plain values where a collection is too small to tell."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05],
                   [0, 0.95, 1.95, 2.95])


def _scores(totals: list[list[int]]):
    """Scores one block; ``totals`` has those of the words, then of ever longer n-grams but the longest."""
    tokens, distinct, *seen = totals[0]
    word_off, longer_off = _discounts(*seen[5:9]), [_discounts(*t[2:6]) for t in totals]
    pairs, met = seen[4], seen[5:9]
    lowered = word_off[1:] @ [met[0], met[1], max(0, distinct - met[0] - met[1])]

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0])

        def answer(n: int) -> list[np.ndarray]:
            """Weights and, but for the longest n-grams, what the chance of a word after them takes; first how often words occur."""
            def take(counts: np.ndarray) -> list[np.ndarray]:
                found = [counts[0] >> 1] if n == 1 else []
                found.append(_weights(counts).copy())
                if n <= len(totals):
                    off, after = longer_off[n - 1], counts[1]
                    known = np.maximum(after, 1)
                    lowered = counts[2:4].T @ off[1:3] + counts[4:7].sum(axis=0) * off[3]
                    found += [known, np.where(after > 0, lowered / known, 1.0)]
                return found
            return _joined(answers.filter(pc.field("n") == n), _STATS if n <= len(totals) else 1, take)

        unigram, follows, known, left = answer(1)
        # Unknown words share what the discounts leave with all others.
        word = (follows - word_off[np.minimum(follows, 3)] + lowered / (distinct + 1)) / max(pairs, 1) if pairs \
            else np.full(len(follows), 1 / (distinct + 1))
        chance, ends = word[block.tokens], block.tokens
        for n, off in enumerate(longer_off, 2):
            context = block.before(ends, block.start)
            known, left = known[context], left[context]
            del context
            ends = block.grams(n)[2]
            at = np.flatnonzero(ends >= 0)
            weight, *after = answer(n)
            weight = weight[ends[at]]
            chance[at] = (weight - off[np.minimum(weight, 3)]) / known[at] + left[at] * chance[at]
            del at, weight
            known, left = after or (None, None)
        base = np.log10((unigram + 1) / (tokens + distinct + 1))[block.tokens]
        add = lambda values: np.add.reduceat(values, block.starts)
        return pa.table({"doc_id": pa.array(block.ids, pa.int64()), "held_out": pa.array(block.held, pa.bool_()),
                         "n_tokens": block.sizes, "n_known": add((unigram > 0)[block.tokens].astype(np.int64)),
                         "train_tokens": np.full(len(block.starts), tokens, np.int64), "base_score": add(base),
                         "score": add(np.log10(chance))})

    return run


def scored(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES, order: int = ORDER) -> DataFrame:
    """Score every document with a model of those for which the column ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    documents have), train_tokens, base_score (add-one unigrams) and score, the
    model's log10 probability of the text. A null text is an empty one, which
    has its end as only token; repeated rows count as often as they occur.
    Perplexity is ``10 ** (-score / n_tokens)``. A word's chance depends on the
    ``order - 1`` words before it, at least one.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    blocks = written(docs.select(F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(False)), text_or_empty(text_col))
                     .mapInArrow(_blocks(block_bytes), BLOCKS))
    segments = max(1, blocks.count())
    asked = pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def ask_longest(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist(_asked(row["block"], *_Block(row).counts(order), segments), asked)

    def ask_shorter(n: int):
        def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
            row = rows.to_pylist()[0]
            longer = _joined(answers, 1 if n == order - 1 else _STATS,
                             lambda counts: [_weights(counts).copy(), (counts[0] & 1).astype(bool)])
            return pa.Table.from_pylist(_asked(row["block"], *_Block(row).stats(n, *longer), segments), asked)
        return run

    found = written(blocks.mapInArrow(ask_longest, ASKED).groupBy("segment").applyInArrow(_answer(1), ANSWERS))
    answers, totals = found.withColumn("n", F.lit(order)), []
    for n in range(order - 1, 0, -1):
        found = written(blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(ask_shorter(n), ASKED)
                        .groupBy("segment").applyInArrow(_answer(_STATS), ANSWERS))
        total = found.where("size(totals) > 0").agg(*[F.sum(F.col("totals")[i]) for i in range(11)]).first()
        answers, totals = answers.unionByName(found.withColumn("n", F.lit(n))), [[t or 0 for t in total], *totals]
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(totals),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
