"""Toxicity of texts, by a small recurrent network that reads every window of words.

A word enters the network as what its spelling and its character n-grams say:
how much oftener labelled toxic documents have them than clean ones. A gated
recurrent unit reads the window forwards, another one backwards, attention
weighs their states, and the weighted sum gives the chance. A document is as
toxic as its worst window, in training as well: each document teaches by the
window that looks worst so far.

One task fits the network, with NumPy, to a bounded sample of labelled documents.
Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import pickle
import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ships_with_tasks, text_or_empty, written

ships_with_tasks(__name__)

#: Words in a window, and from the start of one to that of the next: each word is in two windows.
WINDOW, STEP = 32, 16
#: Labelled documents that the network is fitted to at most, and how long these may be.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 6_000, 50_000
THRESHOLD = 0.7

GRAM = 4
HIDDEN = 8
_INPUTS = 3
_WORDS_AT_ONCE, _WINDOWS_AT_ONCE, _KNOWN_WORDS = 100_000, 2_048, 500_000


def words_of(text: str):
    """Lists of lower-case words, one for all but very long texts; each further list repeats the end of the one before."""
    letters = re.compile(r"[^\W\d_]+")
    if len(text) < _WORDS_AT_ONCE:
        yield letters.findall(text.lower())
        return
    found = (m[0].lower() for m in letters.finditer(text))
    part = list(islice(found, _WORDS_AT_ONCE))
    while part:
        yield part
        more = list(islice(found, _WORDS_AT_ONCE))
        part = more and part[STEP - WINDOW:] + more


def char_grams(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + GRAM] for i in range(max(1, len(marked) - GRAM + 1))]


def window_words(n_words: int) -> np.ndarray:
    """For each window its places in the text, -1 beyond the end. A text without words has no window."""
    n_windows = max(1, -(-(n_words - WINDOW + STEP) // STEP)) if n_words else 0
    at = np.arange(n_windows)[:, None] * STEP + np.arange(WINDOW)
    return np.where(at < n_words, at, -1)


# --- the network ------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_network(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (_INPUTS, 3 * HIDDEN), f"{way}_own": (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
    return {name: (rng.normal(0, 0.3, shape) * (not name.endswith("bias"))).astype(np.float32)
            for name, shape in shapes.items()}


def _read(net: dict, way: str, inputs: np.ndarray, held: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after each word, read in order ``ahead`` or ``back``; ``keep`` also returns what training needs."""
    weights, own, bias = net[f"{way}_in"], net[f"{way}_own"], net[f"{way}_bias"]
    state, steps = np.zeros((len(inputs), HIDDEN), inputs.dtype), []
    states = np.empty((inputs.shape[1], len(inputs), HIDDEN), inputs.dtype)
    for t in range(inputs.shape[1]) if way == "ahead" else reversed(range(inputs.shape[1])):
        new, old = inputs[:, t] @ weights + bias, state @ own
        gates = _sigmoid(new[:, :2 * HIDDEN] + old[:, :2 * HIDDEN])
        stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        idea = np.tanh(new[:, 2 * HIDDEN:] + reset * old[:, 2 * HIDDEN:])
        before, state = state, np.where(held[:, t, None], idea + stay * (state - idea), state)
        states[t] = state
        if keep:
            steps.append((t, before, stay, reset, idea, old[:, 2 * HIDDEN:]))
    return states, steps


def forward(net: dict, inputs: np.ndarray, held: np.ndarray, keep: bool = False):
    """The logit of each window; with ``keep`` also what `gradients` needs."""
    (ahead, steps_ahead), (back, steps_back) = (_read(net, way, inputs, held, keep) for way in ("ahead", "back"))
    states = np.concatenate([ahead, back], axis=2)
    looks = np.where(held.T, states @ net["attend"], -np.inf)
    share = np.exp(looks - looks.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    logits = pooled @ net["out"] + net["out_bias"]
    return (logits, (states, share, pooled, steps_ahead, steps_back)) if keep else logits


def gradients(net: dict, inputs: np.ndarray, held: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over some windows."""
    logits, (states, share, pooled, *steps) = forward(net, inputs, held, keep=True)
    wrong = (_sigmoid(logits) - labels) / len(labels)
    out = {"out": wrong @ pooled, "out_bias": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * net["out"]
    to_share = np.einsum("bh,tbh->tb", to_pooled, states)
    to_looks = share * (to_share - (share * to_share).sum(axis=0))
    out["attend"] = np.einsum("tb,tbh->h", to_looks, states)
    to_states = share[:, :, None] * to_pooled + to_looks[:, :, None] * net["attend"]
    for way, own_steps, cut in zip(("ahead", "back"), steps, (slice(None, HIDDEN), slice(HIDDEN, None))):
        weights = net[f"{way}_own"]
        total = [np.zeros_like(net[f"{way}_{part}"]) for part in ("in", "own", "bias")]
        to_state = np.zeros_like(pooled[:, :HIDDEN])
        for t, before, stay, reset, idea, recalled in reversed(own_steps):
            to_state = to_state + to_states[t][:, cut]
            here = np.where(held[:, t, None], to_state, 0)
            to_idea = here * (1 - stay) * (1 - idea ** 2)
            to_stay = here * (before - idea) * stay * (1 - stay)
            to_reset = to_idea * recalled * reset * (1 - reset)
            to_new = np.concatenate([to_stay, to_reset, to_idea], axis=1)
            to_old = np.concatenate([to_stay, to_reset, to_idea * reset], axis=1)
            for sums, more in zip(total, (inputs[:, t].T @ to_new, before.T @ to_old, to_new.sum(axis=0))):
                sums += more
            to_state = to_state - here + here * stay + to_old @ weights.T
        out |= dict(zip((f"{way}_in", f"{way}_own", f"{way}_bias"), total))
    return out


# --- fitting ----------------------------------------------------------------------

def evidence(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much oftener toxic documents have something than clean ones, as a logarithm; 0 if nobody has it."""
    return (np.log((toxic + share) / (clean + 1 - share)) - np.log(share / (1 - share))).astype(np.float32) / 4


@dataclass
class Model:
    """What scoring needs: the evidence of words and of character n-grams, and the network."""

    words: dict[str, float]
    grams: dict[str, float]
    share: float
    net: dict[str, np.ndarray]

    def inputs(self, word: str) -> tuple[float, float, float]:
        found = [self.grams.get(g, 0.0) for g in char_grams(word)]
        return self.words.get(word, 0.0), sum(found) / len(found), max(found)


def fit(texts: list[str], labels: list[int], seed: int = 42, rounds: int = 8) -> Model:
    """Fit a model to some texts labelled 1 (toxic) or 0.

    A text's own label is left out of the evidence it is trained with. Without
    any words the evidence is empty, and every score becomes the share of toxic
    texts, which counts one more text of each kind than there are.
    """
    labels = np.array(labels, np.int64)
    share = float((labels.sum() + 1) / (len(labels) + 2))
    words: dict[str, int] = {}
    told = [np.array([words.setdefault(w, len(words)) for part in words_of(text) for w in part], np.int64) for text in texts]
    grams: dict[str, int] = {}
    spelling = [np.array([grams.setdefault(g, len(grams)) for g in char_grams(w)]) for w in words]
    grams_in = lambda ids: np.concatenate([spelling[i] for i in ids]) if len(ids) else np.empty(0, np.int64)
    by_word, by_gram = np.zeros((2, len(words))), np.zeros((2, len(grams)))
    for own, label in zip(told, labels):
        distinct = np.unique(own)
        by_word[label, distinct] += 1
        by_gram[label, np.unique(grams_in(distinct))] += 1

    windows, held, owner = [], [], []
    for doc, (own, label) in enumerate(zip(told, labels)):
        at = window_words(len(own))
        if not len(at):
            continue
        distinct, own = np.unique(own, return_inverse=True)
        less, sizes = np.array([[1 - label], [label]]), np.array([len(spelling[i]) for i in distinct])
        starts, spelt = np.cumsum(sizes) - sizes, evidence(*(by_gram[:, grams_in(distinct)] - less), share)
        inputs = np.stack([evidence(*(by_word[:, distinct] - less), share), np.add.reduceat(spelt, starts) / sizes,
                           np.maximum.reduceat(spelt, starts)], axis=1).astype(np.float32)
        windows.append(inputs[own[at]])
        held.append(at >= 0)
        owner.append(np.full(len(at), doc))
    net = new_network(seed)
    if windows:
        _train(net, np.concatenate(windows), np.concatenate(held), np.concatenate(owner), labels, seed, rounds)
    known = lambda ids, counts: {k: float(z) for k, z, n in zip(ids, evidence(*counts, share), counts.sum(axis=0)) if n > 1}
    return Model(known(words, by_word), known(grams, by_gram), share, net)


def _train(net: dict, windows: np.ndarray, held: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int,
           rounds: int) -> None:
    """Adam over the worst window of each text, which is looked for anew in every round."""
    rng, step = np.random.default_rng(seed), 0
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in net.items()}
    worst = np.where(held, windows[:, :, 0], -np.inf).max(axis=1)
    for _ in range(rounds):
        order = np.lexsort([worst, owner])
        chosen = order[np.flatnonzero(np.diff(owner[order], append=-1))]
        for _ in range(max(2, 12_000 // len(chosen))):
            rng.shuffle(chosen)
            for batch in np.array_split(chosen, -(-len(chosen) // 128)):
                step += 1
                for name, g in gradients(net, windows[batch], held[batch], labels[owner[batch]]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    net[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        worst = np.concatenate([forward(net, windows[i:i + _WINDOWS_AT_ONCE], held[i:i + _WINDOWS_AT_ONCE])
                                for i in range(0, len(windows), _WINDOWS_AT_ONCE)])


def fit_to(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
           sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Fit a model to at most ``sample_documents`` labelled ones, chosen by a hash of their id.

    Texts of more than ``sample_chars`` characters and rows without a label do
    not take part. These two parameters bound what the one task that fits the
    model holds. Of repeated ids one text counts, and the label 1 before 0.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(F.col(label_col).cast("int")).alias("_label"))
    text = docs.select(F.col(id_col), text_or_empty(text_col).alias("_text")).where(F.length("_text") <= sample_chars)
    chosen = (text.select(id_col).distinct().join(known, id_col)
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_documents))
    rows = text.join(F.broadcast(written(chosen)), id_col).groupBy(id_col, "_label").agg(F.min("_text").alias("_text"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(id_col)
        model = fit(table["_text"].to_pylist(), table["_label"].to_pylist())
        return pa.table({"model": [pickle.dumps((model.words, model.grams, model.share, model.net))]},
                        pa.schema([("model", pa.binary())]))

    fitted = rows.withColumn("_all", F.lit(0)).groupBy("_all").applyInArrow(run, "model binary").collect()
    return Model(*pickle.loads(fitted[0]["model"])) if fitted else fit([], [])


# --- scoring ----------------------------------------------------------------------

class _Scorer:
    """Scores texts one after another; remembers the inputs of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, int] = {}
        self.table = np.zeros((1 << 14, _INPUTS), np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        ids = self.ids
        for word in set(words).difference(ids):
            if len(ids) == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[len(ids)] = self.model.inputs(word)
            ids[word] = len(ids)
        return np.fromiter(map(ids.__getitem__, words), np.int64, len(words))

    def worst(self, texts: list[str]) -> np.ndarray:
        """The score of each text: the highest chance of all its windows."""
        best = np.full(len(texts), -np.inf)
        waiting, owner, size = [], [], 0
        for doc, text in enumerate(texts):
            if len(self.ids) > _KNOWN_WORDS:
                self._score(waiting, owner, best)
                waiting, owner, size = [], [], 0
                self.forget()
            for words in words_of(text):
                at = window_words(len(words))
                if not len(at):
                    continue
                waiting.append(np.where(at >= 0, self.numbers(words)[at], -1))
                owner.append(np.full(len(at), doc))
                size += len(at)
                if size >= _WINDOWS_AT_ONCE:
                    self._score(waiting, owner, best)
                    waiting, owner, size = [], [], 0
        self._score(waiting, owner, best)
        return np.where(np.isfinite(best), _sigmoid(np.where(np.isfinite(best), best, 0)), self.model.share)

    def _score(self, waiting: list, owner: list, best: np.ndarray) -> None:
        if waiting:
            ids, docs = np.concatenate(waiting), np.concatenate(owner)
            for i in range(0, len(ids), _WINDOWS_AT_ONCE):
                part = ids[i:i + _WINDOWS_AT_ONCE]
                np.maximum.at(best, docs[i:i + _WINDOWS_AT_ONCE], forward(self.model.net, self.table[part], part >= 0))


def scored(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic, and ``predicted``, 1 from ``threshold`` on.

    The text column is replaced by these two; other columns stay. A text
    without words, as an empty or null one, scores the share of toxic texts
    among those that the model was fitted to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text_col]

    def run(batches):
        scorer = _Scorer(shared.value)
        for batch in batches:
            scores = scorer.worst(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores, pa.float64())], ["_row", "score"])

    rows = docs.select(text_or_empty(text_col).alias("_text"), F.struct(F.lit(0).alias("_"), *others).alias("_row"))
    schema = rows.select("_row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).select(
        *[F.col("_row")[c].alias(c) for c in others], "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_to(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
