"""Spelling variants, toxicity and the conversation trie against plain single-process versions.

All words, texts and conversations in here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import prefix_trie, spelling_variants, toxicity


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words(n: int) -> dict[str, int]:
    """Words from few syllables, so that many are near each other and grams are frequent."""
    rng = random.Random(3)
    words = {}
    while len(words) < n:
        word = "".join(rng.choice(["ab", "ba", "é", "aa", "ing", "𝔞", "b"]) for _ in range(rng.randint(3, 6)))
        if len(word) >= 5:
            words[word] = rng.choice([3, 3, 4, 9, 20, 50, 700])
    return words


def expected_variants(words: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 2 * n else None
        out[word] = (form, n, len(near), form and words[form])

    def root(word):
        while out[word][0]:
            word = out[word][0]
        return word

    return {w: (f, root(w), n, k, m) for w, (f, n, k, m) in out.items()}


def test_spelling_variants_equal_all_comparisons(spark):
    words = made_words(500)
    rows = spark.createDataFrame([*words.items(), (None, 5), ("abc", 900)], "word string, n int")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
           for r in spelling_variants.spelling_variants(rows).collect()}
    assert got == expected_variants(words)
    assert spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_short_words_and_few_dictionary_grams(spark):
    words = spark.createDataFrame([(w, 1) for w in ("ab", "abc", "bc", "xyz", "ac")], "word string, n long")
    pairs = spelling_variants.near_words(words, min_length=2, list_words=1, dictionary_grams=3).collect()
    assert sorted((r["word"], r["near"]) for r in pairs) == sorted(
        (a, b) for a in ("ab", "abc", "bc", "xyz", "ac") for b in ("ab", "abc", "bc", "xyz", "ac") if one_edit(a, b))
    with pytest.raises(ValueError):
        spelling_variants.near_words(words, min_length=1)


def test_words_are_counted_over_all_texts(spark):
    rows = [("Hello hello, HELLO!",), ("hellO ÉCOLE école",), (None,), ("",), ("1 école École ab ab ab",)]
    got = spelling_variants.word_counts(spark.createDataFrame(rows, "text string"), min_count=2).collect()
    assert {r["word"]: r["n"] for r in got} == {"hello": 4, "école": 2, "École": 2}


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network(1).items()}
    inputs, labels = rng.normal(size=(5, 7, 3)), np.array([1, 0, 1, 0, 0.0])
    held = np.arange(7) < np.array([7, 3, 1, 5, 7])[:, None]

    def loss():
        logits = toxicity.forward(net, inputs, held)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    found = toxicity.gradients(net, inputs, held, labels)
    for name, weights in net.items():
        at = tuple(rng.integers(0, s) for s in weights.shape)
        start, change = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = start + step
            change.append(loss())
        weights[at] = start
        assert (change[0] - change[1]) / 2e-5 == pytest.approx(found[name][at], abs=1e-7)


def test_windows_hold_every_word_in_long_texts_too():
    for n in (1, 16, 31, 32, 33, 48, 49, 1000):
        at = toxicity.window_words(n)
        assert set(at[at >= 0]) == set(range(n)) and (at[:, 0] >= 0).all()
    assert len(toxicity.window_words(0)) == 0
    long = " ".join(f"w{chr(97 + i % 26)}" for i in range(250_000))
    parts = list(toxicity.words_of(long))
    overlap = toxicity.WINDOW - toxicity.STEP
    assert len(parts) == 3 and parts[0] + parts[1][overlap:] + parts[2][overlap:] == long.split()


def toy_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Texts of invented words; toxic ones have one of three insults somewhere."""
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words = [rng.choice("lorem ipsum dolor sit amet elit sed do magna".split()) for _ in range(rng.randint(5, 120))]
        labels.append(int(rng.random() < 0.2))
        if labels[-1]:
            words.insert(rng.randint(0, len(words)), rng.choice(["blockhead", "Numbskull", "NITWIT!"]))
        texts.append(" ".join(words))
    return texts, labels


def test_toxic_texts_are_told_apart_wherever_the_insult_stands(spark):
    model = toxicity.fit(*toy_texts(400, 1))
    texts, labels = toy_texts(300, 2)
    rows = [(i, t, "left alone") for i, t in enumerate(texts)]
    rows += [(1000, None, None), (1001, "", None), (1002, "12 34 ...", None), (1003, "lorem " * 120_000 + "nitwit", None),
             (1003, "lorem " * 120_000 + "nitwit", None)]
    got = toxicity.scored(spark.createDataFrame(rows, "doc_id long, text string, score_note string"), model).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    found = {r["doc_id"]: r for r in got}
    assert np.mean([found[i]["predicted"] == y for i, y in enumerate(labels)]) > 0.98
    assert {found[i]["score"] for i in (1000, 1001, 1002)} == {model.share} and found[1003]["predicted"] == 1
    assert found[0]["score_note"] == "left alone"


def test_a_model_of_no_labels_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = toxicity.fit_to(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert toxicity.scored(docs, model).first()["score"] == pytest.approx(0.5, abs=0.2)


def expected_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
            if d:
                children[said[:d - 1]].add(said[:d])
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("range_turns", [5, 60, 100_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, range_turns):
    """Also where many ranges share a conversation, and where one is longer than the matrix is wide."""
    rng = random.Random(9)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["a", "bé", ""]))
    made = {c: tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))) for c in range(-20, 60)}
    made |= {c: (("user", "hi"), ("bot", "yes")) for c in range(100, 140)}
    long = tuple(("user", str(i)) for i in range(50))
    made |= {200: long, 201: long, 202: long[:17], 203: long[:16], 204: (*long[:40], ("bot", "x"))}
    rows = [(c, list(said)) for c, said in made.items()]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(3)
    got = prefix_trie.prefix_trie(table, range_turns=range_turns).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected_trie(made)


def test_trie_of_rows_with_nulls_and_of_nothing(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, "a"), (1, 2, "bot", "b"), (2, 0, "", "a"), (2, 1, "bot", None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    conversations = prefix_trie.conversations_of(turns)
    want = {1: (("", "a"), ("bot", "b"), ("bot", "b")), 2: (("", "a"), ("bot", ""))}
    assert {r["conv_id"]: tuple(map(tuple, r["turns"])) for r in conversations.collect()} == want
    assert set(map(tuple, prefix_trie.prefix_trie(conversations).collect())) == expected_trie(want)
    assert prefix_trie.prefix_trie(conversations.limit(0)).count() == 0
    silent = conversations.select("conv_id", F.lit(None).cast(conversations.schema["turns"].dataType).alias("turns"))
    assert set(map(tuple, prefix_trie.prefix_trie(silent).collect())) == expected_trie({1: (), 2: ()})
