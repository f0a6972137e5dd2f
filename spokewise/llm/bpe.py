"""Byte-pair encoding by backtracking, and decoding through an offset table.

Merging pair after pair needs several passes over a text. Here an
Aho-Corasick automaton finds the longest token at each position in one pass,
and the encoder takes them from left to right. A token may follow another only
if merging their joint bytes would have kept the two apart; if none fits, the
encoder steps back and tries the next shorter one. Positions that turned out
to be dead ends are never tried twice, so the time stays linear, and the result
is the one that the merges give.

Texts are split into words first, as the vocabulary asks for, and the ids of
words seen before are looked up. Short words that are new are encoded many at a
time, as arrays: each turn merges one pair in all words of one length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ships_with_tasks, text_or_empty

ships_with_tasks(__name__)

#: The split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same in terms of the standard library, which is faster; right for all but `_unlike` characters.
FAST_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"

#: Words whose ids a task remembers at one time, and the longest of them in characters.
REMEMBERED_WORDS = 700_000
REMEMBERED_CHARS = 64

#: Texts are split into words together up to about this many characters, and words up to so many bytes are merged as arrays.
SPLIT_CHARS = 1 << 20
MERGED_BYTES = 32


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _unlike() -> str:
    """Characters that the two split patterns may class differently, as a character class.

    All characters beyond the first 65,536 count, which keeps the class a quick table lookup.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    odd: set[str] = set()
    for ours, theirs in ((r"[^\W\d_]", r"\p{L}"), (r"\d", r"\p{N}"), (r"\s", r"\s")):
        odd |= set(re.findall(ours, every)) ^ set(regex.findall(theirs, every))
    return "[" + "".join(map(re.escape, sorted(odd))) + "\U00010000-\U0010ffff]"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> dict:
    """What tasks need of a tokenizer file: tokens as bytes by id, merges, special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters, vocab = _byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    return {"tokens": tokens, "special": special, "unlike": _unlike(),
            "merges": [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]}


class Encoder:
    """Encodes and decodes texts with one vocabulary from `load_vocabulary`."""

    def __init__(self, vocabulary: dict):
        self.tokens: list[bytes] = vocabulary["tokens"]
        special = vocabulary["special"]
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        self.unlike, self.fast = re.compile(vocabulary["unlike"]), re.compile(FAST_WORDS)
        self.exact = regex.compile(WORDS)

        # A token's rank is the turn at which it is merged; single bytes come before all merges.
        self.joined = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(vocabulary["merges"])}
        self.rank, self.parts = [-1] * len(self.tokens), [None] * len(self.tokens)
        for (a, b), (rank, c) in self.joined.items():
            if self.parts[c] is None:
                self.rank[c], self.parts[c] = rank, (a, b)
        self.ids = {t.decode("latin-1"): i for i, t in enumerate(self.tokens) if t and i not in special.values()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}

        lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.letters = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.words = _Words(self)

        # The merges by pair of tokens, and what each makes; the turn after the last stands for none.
        pairs = np.array([(a * len(self.tokens) + b, rank) for (a, b), (rank, _) in self.joined.items()], dtype=np.int64)
        self.pairs, self.turns = pairs.reshape(-1, 2)[pairs.reshape(-1, 2)[:, 0].argsort()].T.copy()
        self.made = np.array([c for _, _, c in vocabulary["merges"]], dtype="<u4")
        self.bytes = np.array([self.ids.get(chr(b), 0) for b in range(256)], dtype="<u4")
        self.byte_turns = self.turn_of(*np.meshgrid(self.bytes, self.bytes, indexing="ij"))

    def compatible(self, a: int, b: int) -> bool:
        """Whether the merges leave ``a`` and ``b`` apart when one follows the other.

        Undoes the merges inside the two, latest first. If the parts that touch
        at some point could have been joined at an earlier turn, they would have.
        """
        known = self.fits.get((a, b))
        if known is not None:
            return known
        pair, limit, fits = (a, b), len(self.joined), True
        while True:
            joint = self.joined.get((a, b))
            if joint and joint[0] < limit:
                fits = False
                break
            if self.parts[a] is None and self.parts[b] is None:
                break
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.parts[a][1]
            else:  # at the same turn the pair further left is merged first
                limit, b = self.rank[b] + 1, self.parts[b][0]
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def prefix_of(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            text = self.tokens[token].decode("latin-1")
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1)
                                        if text[:n] in self.ids), None)
        return self.shorter[token]

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8", "replace").decode("latin-1")
        whole = self.ids.get(data)
        if whole is not None:
            return [whole]
        longest = [0] * len(data)
        for end, (token, length) in self.automaton.iter(data):  # later ends are longer tokens
            longest[end - length + 1] = token
        found: list[int] = []
        dead, at, token = set(), 0, longest[0]
        while at < len(data):
            end = at + len(self.tokens[token])
            if end not in dead and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = end
                token = longest[at] if at < len(data) else 0
                continue
            shorter = self.prefix_of(token)
            while shorter is None:  # nothing fits here: give up the token before
                dead.add(at)
                token = found.pop()
                at -= len(self.tokens[token])
                shorter = self.prefix_of(token)
            token = shorter
        return found

    def turn_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The turn at which each two tokens are merged, or the number of merges."""
        if not len(self.pairs):
            return np.zeros(a.shape, np.int64)
        pair = a.astype(np.int64) * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.turns[at], len(self.made))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of many short words: the merges in their order, one in each word at a time."""
        data = [w.encode("utf-8", "replace") for w in words]
        whole = [self.ids.get(d.decode("latin-1")) for d in data]
        found = [b"" if i is None else np.uint32(i).tobytes() for i in whole]
        lengths = np.array([len(d) if i is None else 0 for d, i in zip(data, whole)], dtype=np.int64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            word = np.flatnonzero(lengths == length)
            letters = np.frombuffer(b"".join([data[i] for i in word.tolist()]), np.uint8).reshape(-1, length)
            token, turn = self.bytes[letters], self.byte_turns[letters[:, :-1], letters[:, 1:]]
            # Words not yet done have had as many merges each, so they have as many tokens left.
            for size in range(length, 0, -1):
                row = np.arange(len(word))
                at = turn.argmin(axis=1) if size > 1 else np.zeros(len(word), np.int64)
                goes_on = turn[row, at] < len(self.made) if size > 1 else np.zeros(len(word), bool)
                ids = token[~goes_on].tobytes()
                for i, done in enumerate(word[~goes_on].tolist()):
                    found[done] = ids[4 * size * i:4 * size * (i + 1)]
                word, token, turn, at = word[goes_on], token[goes_on], turn[goes_on], at[goes_on]
                if not len(word):
                    break
                row = np.arange(len(word))
                token[row, at] = self.made[turn[row, at]]
                token = token[np.arange(size) != at[:, None] + 1].reshape(-1, size - 1)
                turn = turn[np.arange(size - 1) != at[:, None]].reshape(-1, size - 2)
                for pair in (at - 1, at):
                    there = (pair >= 0) & (pair < size - 2)
                    r, p = row[there], pair[there]
                    turn[r, p] = self.turn_of(token[r, p], token[r, p + 1])
        return found

    def encode_all(self, texts: list[str]):
        """Yield the ids of each text, as `encode` gives them."""
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= SPLIT_CHARS or end == len(texts):
                yield from self._encode_together(texts[start:end])
                start, size = end, 0

    def _encode_together(self, texts: list[str]):
        plain = [self.at_special is None or not self.at_special.search(t) for t in texts]
        split = [self._split(t) if p else [] for t, p in zip(texts, plain)]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = [w for w in set().union(*split).difference(self.words) if len(w.encode("utf-8", "replace")) <= MERGED_BYTES]
        self.words.update(zip(new, self.encode_words(new)))
        for text, p, words in zip(texts, plain, split):
            yield b"".join(map(self.words.__getitem__, words)) if p else self.encode(text)

    def _split(self, text: str) -> list[str]:
        return (self.exact if self.unlike.search(text) else self.fast).findall(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.at_special is None or not self.at_special.search(text):
            return self._encode_plain(text)
        return b"".join(self.special[part] if part in self.special else self._encode_plain(part)
                        for part in self.at_special.split(text) if part)

    def _encode_plain(self, text: str) -> bytes:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        """Text of ids in UTF-8; broken sequences become replacement characters."""
        at = np.frombuffer(ids, dtype="<u4")
        start = self.offsets[at]
        length = self.offsets[at + 1] - start
        ends = np.cumsum(length)
        take = np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        return self.letters[take].tobytes().decode("utf-8", "replace").encode()


class _Words(dict):
    """Ids of the words met so far, encoded at first sight."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode_word(word), dtype="<u4").tobytes()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids


def map_encoded(docs: DataFrame, columns: list[str], text_col: str, rows_of, schema: str,
                vocabulary_path: str | None = None) -> DataFrame:
    """Encode every text and turn it into rows.

    ``rows_of(encoder, ids, *values)`` gets the ids as bytes and the values of
    ``columns``, and yields tuples in the order of ``schema``. A null text is
    encoded as an empty one. Ids never leave the task unless ``rows_of`` returns them.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path or tokenizer_file()))
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()])
                       for f in spark.createDataFrame([], schema).schema.fields])

    def run(batches):
        # A worker keeps a broadcast value between tasks, and with it the encoder and the words it knows.
        encoder = vocabulary.value.get("encoder") or vocabulary.value.setdefault("encoder", Encoder(vocabulary.value))
        for batch in batches:
            *values, texts = (column.to_pylist() for column in batch.columns)
            rows = [row for ids, *value in zip(encoder.encode_all(texts), *values) for row in rows_of(encoder, ids, *value)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), arrow.types)]
                if rows else [pa.array([], kind) for kind in arrow.types], schema=arrow)

    return docs.select(*columns, text_or_empty(text_col).alias("_encoded_text")).mapInArrow(run, schema)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def encode_column(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  vocabulary_path: str | None = None) -> DataFrame:
    """The id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document."""
    return map_encoded(docs, [F.col(id_col).cast("long").alias(id_col)], text_col,
                       lambda _, ids, doc: [(doc, len(ids) // 4, ids)], f"`{id_col}` long, n_tokens long, ids binary",
                       vocabulary_path)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    def digests(encoder: Encoder, ids: bytes, doc):
        return [(doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest())]

    return map_encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"], "text", digests,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
