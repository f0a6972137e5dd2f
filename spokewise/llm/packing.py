"""Packing documents into token sequences of a fixed length.

Documents are dealt into partitions, and each is packed by best-fit
decreasing: the longest piece first, each into the fullest sequence that still
has room for it. Dual-feasible functions give a lower bound on the sequences
that a partition needs. Where the packing meets it, no better one exists and
the partition is done but for its emptiest sequence. Elsewhere all sequences
that have room left are taken apart. Their documents are dealt out anew among
fewer partitions, until one is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import Encoder, map_encoded
from .common import ships_with_tasks, written

ships_with_tasks(__name__)

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_PARTITION = 20_000

PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences that could hold these pieces, by dual-feasible functions.

    A dual-feasible function maps lengths so that what fits one sequence still
    adds up to at most one. Any such sum is a lower bound; the largest counts.
    """
    if not len(lengths):
        return 0
    size, count = np.unique(np.asarray(lengths, dtype=np.int64), return_counts=True)
    best = -(-int(size @ count) // capacity)
    for least in size[size <= capacity // 2]:
        # Leaves out what is shorter, and counts what leaves room for nothing else as a whole sequence.
        value = np.where(size > capacity - least, capacity, np.where(size >= least, size, 0))
        best = max(best, -(-int(value @ count) // capacity))
    for k in range(1, 25):
        # Rounds down to multiples of 1/k, but keeps exact multiples of 1/(k+1).
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(value @ count) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and how many sequences there are."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: a sequence with room for r more tokens exists
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room, made = made, capacity, made + 1
        sequence[at], offset[at] = chosen, capacity - room
        left = room - length
        if left:
            open_by_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, made


def _packer(capacity: int, turn: int, last: bool):
    """Packs one partition; ``placed`` tells which pieces stay where they are."""
    def one(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "descending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        part, lengths = table["_part"][0].as_py(), table["length"].to_numpy()
        sequence, offset, made = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths, minlength=made)
        # Even a certified partition passes its emptiest sequence on: joined, such remainders fill fewer.
        settled = last or ((made == lower_bound(lengths, capacity)) & (sequence != np.argmin(filled)))
        return (table.drop_columns(["_part"])
                .append_column("sequence_id", pa.array((turn << 59) + (part << 24) + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("placed", pa.array(settled | (filled[sequence] == capacity))))

    return one


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_partition: int = PIECES_PER_PARTITION,
         max_rounds: int = 6) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has the other columns of `PLACED`, with lengths from 1 to
    ``capacity``. Rows may repeat and ids may be null. Whole-length pieces
    get a sequence of their own without being sorted.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = written(pieces.select(*columns))
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, left = [whole], pieces.where(F.col("length") < capacity)
    for turn in range(max_rounds):
        count = left.count()
        if not count:
            break
        partitions = max(1, -(-count // pieces_per_partition))
        last = partitions == 1 or turn == max_rounds - 1

        dealt = left.select(*columns, F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32"),
                                             F.lit(partitions)).alias("_part"))
        packed = written(dealt.groupBy("_part").applyInArrow(_packer(capacity, turn, last), f"{PLACED}, placed boolean"))
        done.append(packed.where("placed").drop("placed"))
        left = packed.where("not placed").select(*columns)
        if last:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's ids, closed by ``end_id``, as pieces of at most ``capacity`` tokens.

    Only longer documents are cut; their first piece takes what is over, so
    that all others fill a sequence. A null text has the closing id alone.
    """
    end = np.uint32(end_id).tobytes()

    def cut(_: Encoder, ids: bytes, doc):
        ids += end
        n = len(ids) // 4
        edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
        return [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]

    return map_encoded(docs, [F.col(id_col).cast("long").alias("doc_id")], text_col, cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long", vocabulary_path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
