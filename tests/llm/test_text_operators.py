"""The text operators against plain single-process versions, on small and odd rows.

All texts, addresses and numbers in here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm import (bpe, exact_dedup, ngram_join, ngram_lm, packing, pii, quality_rules, sharding,
                           substring_dedup, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts(odd_dir):
    import duckdb
    return dict(duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{odd_dir}/documents.parquet' "
                           "WHERE doc_id < 300").fetchall())


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).where("doc_id < 300")


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, blanks, repeats and columns named like internal ones."""
    rows = [(None, None, "x"), (None, "a b c d e f", None), (1, "", "x"), (2, " \n ", "y"), (3, "a b c d e f", "x"),
            (3, "a b c d e f", "x"), (4, "A b c d e f", "x"), (5, "x" * 30_000, "y")]
    return spark.createDataFrame([(*r, "left alone", 7) for r in rows],
                                 "doc_id long, text string, source string, _id string, _hash long")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_copy_groups_keep_the_largest_id(docs, texts):
    got = by_id(exact_dedup.copy_groups(docs, hash_all=True))
    for doc, text in texts.items():
        same = [d for d, t in texts.items() if t == text]
        assert (got[doc].keep_id, got[doc].group_size, got[doc].kept) == (max(same), len(same), doc == max(same))
        assert got[doc].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_without_copies_leaves_one_row_of_each_text(odd_rows):
    left = exact_dedup.without_copies(odd_rows)
    assert left.columns == odd_rows.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted(
        ["", " \n ", "a b c d e f", "A b c d e f", "x" * 30_000])


def test_shards_match_the_mixture(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    got = sharding.interleaved_shards(rows, 7, rows_per_bucket=50).collect()
    for shard in range(7):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (143, 144)
        assert abs(sum(r.source == "hot" for r in own) - len(own) * 2 / 3) <= 2
    assert sharding.interleaved_shards(rows.limit(0), 7).count() == 0


def test_encoding_equals_the_merges():
    encoder = bpe.Encoder(bpe.load_vocabulary(bpe.tokenizer_file()))
    merges = Tokenizer.from_file(bpe.tokenizer_file())
    rng = random.Random(5)
    letters = "abeth  \n'sé½Ⅷ中́👩\x1c\x85_-1"
    made = ["", "a<|endoftext|>b", "a" * 5000, " " * 999] + [
        "".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(400)]
    for text in made:
        ids = merges.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert encoder.decode(encoder.encode(text)).decode() == merges.decode(ids, skip_special_tokens=False)


def test_new_words_encoded_together_get_the_ids_of_single_texts(monkeypatch):
    vocabulary = bpe.load_vocabulary(bpe.tokenizer_file())
    merges = Tokenizer.from_file(bpe.tokenizer_file())
    special = next(iter(vocabulary["special"]), "")
    # Made-up texts: unknown words of many lengths, some too long to merge as arrays, odd characters and no text.
    texts = ["", "thnthath qwxzv einkeitüä 😀😀 ÿ", "a" * 31 + " " + "ab" * 17 + " é" * 9, f"end{special}of {special}",
             "\n\n  x1234567 ___==>>", " ".join("xqzvjk"[:i] * 3 for i in range(1, 7))]
    monkeypatch.setattr(bpe, "SPLIT_CHARS", 40)
    single, together = bpe.Encoder(vocabulary), bpe.Encoder(vocabulary)
    expected = [np.array(merges.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert [single.encode(t) for t in texts] == expected
    assert list(together.encode_all(texts)) == expected
    # Looked up now.
    assert list(together.encode_all(texts)) == expected


def test_only_needed_counts_of_ngrams_are_kept_in_memory():
    counts = np.arange(8 * 20_000).reshape(8, -1)
    answers = pa.table({"segment": pa.array([*range(9, -1, -1)], pa.int32()),
                        "counts": [ngram_lm.packed((counts + i).reshape(-1)) for i in range(9, -1, -1)]})
    tracemalloc.start()
    try:
        weights, = ngram_lm._joined(answers, 8, lambda c: [c[7].copy()])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (weights == np.concatenate([counts[7] + i for i in range(10)])).all()
    assert peak < 10 * counts.nbytes / 2


def test_packing_is_gapless_and_meets_the_bound(spark):
    rng = random.Random(3)
    rows = [(i if i % 9 else None, 0, 0, rng.randrange(1, 101), 1) for i in range(600)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack(pieces, 100, pieces_per_partition=100).collect()
    assert Counter(r.length for r in got) == Counter(r[3] for r in rows)
    bins = {}
    for r in got:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    # Even partitions of a hundred pieces lose little against packing everything in one place.
    assert len(bins) <= 1.03 * packing.best_fit_decreasing(np.array([r[3] for r in rows]), 100)[2]


def test_lower_bound_sees_halves():
    assert packing.lower_bound(np.array([51, 51, 51]), 100) == 3
    assert packing.lower_bound(np.array([], dtype=int), 100) == 0


def test_measures_count_repeated_windows(docs, texts):
    got = by_id(quality_rules.measures(docs))
    for doc, text in texts.items():
        words, seen, inside = WORD.findall(text), {}, set()
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i:i + 8]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                inside.update(j for i in places for j in range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words, got[doc].n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))


def test_rules_find_planted_junk(spark):
    rows = [(i, ("word " * 3 + f"n{i} ") * 9 if i % 4 else "## $$ %% " * 3 + f"w{i} " * 25, int(i % 4 > 0))
            for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality_rules.written(quality_rules.measures(df))
    rules = quality_rules.learn_rules(measured, df)
    verdict = {r.doc_id: r.ok for r in measured.select("doc_id", quality_rules.keeps(rules).alias("ok")).collect()}
    assert sum(verdict[i] == bool(q) for i, _, q in rows) >= 396
    assert quality_rules.learn_rules(measured, df.limit(0)) == []


def test_scores_predict_held_out_texts(docs, texts):
    got = by_id(ngram_lm.scored(docs, F.col("doc_id") % 5 == 4))
    tokens = {d: WORD.findall(t.translate(LOWER)) + [None] for d, t in texts.items()}
    counts = Counter(w for d, words in tokens.items() if d % 5 != 4 for w in words)
    total = sum(counts.values())
    for d, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[d].n_tokens, got[d].n_known) == (len(words), sum(w in counts for w in words))
        assert got[d].train_tokens == total and got[d].base_score == pytest.approx(base)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_plain_recursion(spark, order):
    """Word by word from dictionaries of n-grams, with a text's start as one word."""
    rng = random.Random(order)
    texts = [" ".join(rng.choice("abcdefghijkl"[:rng.choice([3, 12])]) for _ in range(rng.randrange(30))) for _ in range(90)]
    rows = [["<", *t.split(), ">"] for t in texts]
    weights = {order: Counter(tuple(r[i:i + order]) for r in rows[9:] for i in range(len(r) - order + 1))}
    for n in range(order - 1, 0, -1):
        weights[n] = Counter(g[1:] for g in weights[n + 1]) + Counter(tuple(r[:n]) for r in rows[9:] if 1 < n <= len(r))
    off = {n: ngram_lm._discounts(*[sum(c == k for c in w.values()) for k in (1, 2, 3, 4)]) for n, w in weights.items()}

    def chance(gram):
        n = len(gram)
        after = [c for g, c in weights[n].items() if g[:-1] == gram[:-1]]
        lower = chance(gram[1:]) if n > 1 else 1 / (len(after) + 1)
        own, left = weights[n][gram], sum(off[n][min(c, 3)] for c in after)
        return (own - off[n][min(own, 3)] + left * lower) / sum(after) if after else lower

    got = by_id(ngram_lm.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                F.col("doc_id") < 9, block_bytes=300, order=order))
    for doc, r in enumerate(rows):
        want = sum(math.log10(chance(tuple(r[max(0, i - order + 1):i + 1]))) for i in range(1, len(r)))
        assert got[doc].score == pytest.approx(want)


def plain_spans(text):
    found = []
    forms = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for kind, form in enumerate(forms):
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_and_masks(spark, docs, texts):
    extra = ["a@b.com_x@y.z 1.2.3.4.5.6.7.8", "é😀 q@w.e 4111 1111 1111 1111", "1 " * 5000, "+1 (234) 555-1234.", None,
             " ".join("4111111111111111"), "-".join("4111111111111111")]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 1000)), "doc_id long, text string"))
    got = by_id(pii.all_spans(df))
    for doc, text in {**texts, **dict(enumerate(extra, 1000))}.items():
        assert [tuple(s) for s in got[doc].plain] == plain_spans(text or "")
    clean = by_id(pii.masked(df))
    assert clean[1001].text == "é😀 [EMAIL] [CARD]" and clean[1003].text == "[PHONE]." and clean[1004].text is None
    assert clean[1005].text == clean[1006].text == "[CARD]"


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"call {i} times, card {4111111111111111 if i % 20 else 4111111111111112} now") for i in range(40)]
    found = pii.written(pii.plain_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    more = pii.discovered(found, min_confidence=0.4, min_known=1).collect()
    assert len(more) == 2 and all(r.more[0].kind == 2 for r in more)


def test_words_around_known_ones_reveal_other_forms(spark):
    """Phones and addresses in other forms are masked next to trusted words, order numbers are not."""
    names = ["oak", "elm", "fir", "ash", "yew"]
    known = [f"Tel: +1 (555) 010-{i:04} {names[i % 5]}{i}, mail: user{i}@mail.example" for i in range(60)]
    known += [f"{names[i % 5]}{i} +1 (555) 020-{i:04} (mobile)" for i in range(60)]
    known += [f"order {20000000 + i} {names[i % 5]}{i}" for i in range(60)]
    hidden = {"Tel: 555-123-4567 or so": "Tel: [PHONE] or so", "Tel: 0049 30 1234567.": "Tel: [PHONE].",
              "tel: (555) 123-4567": "tel: [PHONE]", "Tel: 06 12 34 56 78": "Tel: [PHONE]", "at 5551239876 (mobile)": "at [PHONE] (mobile)",
              "mail: ann [at] mail [dot] example": "mail: [EMAIL]", "order 20000099 (mobile)": "order 20000099 (mobile)",
              "about 5551234599 grains": "about 5551234599 grains"}
    rows = list(enumerate([*hidden, *known]))
    clean = by_id(pii.masked(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [clean[i].text for i in range(len(hidden))] == list(hidden.values())


@pytest.mark.parametrize("n, threshold", [(3, 0.9), (5, 0.8)])
def test_similar_groups_lose_no_link(spark, n, threshold):
    rng = random.Random(n)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([4, 12, 40, 150]))]
        for _ in range(12):
            other = list(words)
            for _ in range(rng.randrange(5)):
                other[rng.randrange(len(other))] = f"v{rng.randrange(99)}"
            rows.append((len(rows), " ".join(other)))
    rows += [(len(rows), None), (len(rows) + 1, "  ")]
    check_groups(spark, rows, n, threshold)


@pytest.mark.parametrize("n, threshold", [(3, 0.9), (5, 0.8)])
def test_variants_link_through_like_changes(spark, n, threshold):
    """One text with a few out of few changes each: words replaced, left out or put in, some beyond the threshold."""
    rng = random.Random(7 * n)
    words = [f"w{i}" for i in range(130)]
    changes = [(rng.randrange(130), rng.choice([[], ["x"], ["y", "z"], [f"v{i}" for i in range(12)]])) for i in range(14)]
    rows = []
    for i in range(200):
        other = [[w] for w in words]
        for at, what in rng.sample(changes, rng.randrange(1, 7)):
            other[at] = what
        rows.append((i, " ".join(w for part in other for w in part)))
    check_groups(spark, rows, n, threshold)


def check_groups(spark, rows, n, threshold):
    """Compare groups with those found by comparing all pairs."""
    sets = {i: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
            for i, t in rows for w in [(t or "").split()]}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= round(100 * threshold) * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = by_id(ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, threshold))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_signature_counts_are_bounded_by_size(threshold):
    values = np.random.default_rng(7).integers(0, 2 ** 64, 5000, np.uint64)
    for size in (1, 2, 3, 10, 100, 5000):
        found = ngram_join.signatures(np.unique(values[:size]), threshold)
        assert 0 < len(found) <= ngram_join.most_signatures(ngram_join.band_of(size, threshold), threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_similar_sets_share_the_fewest_signatures(threshold):
    rng, met = np.random.default_rng(5), 0
    for size in [*range(1, 60), *range(60, 1500, 37)] * 4:
        values = np.unique(rng.integers(0, 1 << 63, 3 * size, dtype=np.uint64) * np.uint64(2))
        rng.shuffle(values)
        gone = rng.integers(0, size + 1) if size < 4 else rng.integers(0, int(size * (1 - threshold)) + 1)
        new = max(0, math.floor((size - gone) / threshold + 1e-9) - size)
        a, b = np.sort(values[:size]), np.sort(values[gone:size + new])
        common = size - gone
        if not common or common < threshold * (size + new) - 1e-9:
            continue
        bands = [ngram_join.band_of(len(x), threshold) for x in (a, b)]
        for parity in (0, 1):
            if ngram_join._bands(bands[0], parity) == ngram_join._bands(bands[1], parity):
                shared = np.intersect1d(*(ngram_join.signatures(x, threshold, parity) for x in (a, b)))
                assert len(shared) >= max(ngram_join.fewest_shared(x, threshold, parity) for x in (a, b))
                met += 1
    assert met > 300


def test_repeated_prefixes_group_equal_strings():
    rng = random.Random(1)
    text = np.array([rng.randrange(1, 3) for _ in range(600)] + [0], np.uint8)
    order, group = substring_dedup.repeated_prefixes(text, 9)
    strings = {}
    for start, number in zip(order.tolist(), group.tolist()):
        if start + 9 < len(text):
            strings.setdefault(number, set()).add(text[start:start + 9].tobytes())
    assert all(len(s) == 1 for s in strings.values())
    assert len(strings) == len({text[i:i + 9].tobytes() for i in range(len(text) - 9)})


def test_passages_stay_where_they_came_first(docs, texts):
    got, first = by_id(substring_dedup.covered(docs)), {}
    data = {d: t.encode() for d, t in sorted(texts.items())}
    for doc, b in data.items():
        for i in range(len(b) - 49):
            first.setdefault(b[i:i + 50], doc)
    for doc, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(x for x, y in zip(b, gone) if not y)
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(b), sum(gone), runs)
        assert got[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_archives_round_trip(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n" * 20
    rows = [(5, "http://a/x", long), (3, "http://a/y", long), (4, None, None), (9, "http://b", "short"),
            (8, "http://b", "short"), (None, "http://c", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_captures(pages, str(tmp_path / "archive"))
    got = warc.assemble(warc.read_records(spark, str(tmp_path / "archive"), with_payload=True)).collect()
    assert len(got) == len(rows)
    kinds = {r.page["page-id"]: r for r in got}
    assert kinds["5"].type == "revisit" and kinds["5"].original.page["page-id"] == "3"
    assert {k: bytes(r.payload).decode() for k, r in kinds.items() if r.type == "response"} == {
        "3": long, "4": "", "9": "short", "8": "short", "": "é" * 60}
    assert all(len(r.request) == 1 and len(r.metadata) == 1 for r in got)


def test_odd_rows_and_empty_tables(odd_rows):
    empty = odd_rows.limit(0)
    for step, rows in ((substring_dedup.covered, 8), (ngram_join.similar_groups, 8), (exact_dedup.copy_groups, 8),
                       (pii.masked, 8), (quality_rules.measures, 8), (packing.token_pieces, None)):
        assert rows in (None, step(odd_rows).count())
        assert step(empty).count() == 0
    held = F.lit(False)
    assert ngram_lm.scored(odd_rows, held).count() == 8 and ngram_lm.scored(empty, held).count() == 0
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_variants_do_not_meet_in_pairs(spark, monkeypatch):
    draw = random.Random(3)
    text, rows = [f"w{draw.randrange(5000)}" for _ in range(300)], []
    for i in range(300):
        words = list(text)
        for _ in range(draw.randrange(1, 14)):
            words[draw.randrange(300)] = f"x{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    compared, plain = [], ngram_join._with_members
    monkeypatch.setattr(ngram_join, "_with_members", lambda pairs, full: compared.append(pairs.count()) or plain(pairs, full))
    ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert sum(compared[1:]) < 2 * len(rows)


def test_damaged_archives_raise():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert len(list(warc.parse_archive(record * 2))) == 2
    for broken in (record + record[:-6], record + b"junk"):
        with pytest.raises(ValueError, match="damaged"):
            list(warc.parse_archive(broken))
        assert len(list(warc.parse_archive(broken, keep_broken=True))) == 1


def test_common_words_reveal_nothing(spark):
    # Made-up card numbers; the last one fails its check digit.
    cards = [card for card in (f"4111 1111 1111 {n}" for n in range(1000, 1400)) if plain_spans(card)]
    rows = [(i, f"use of {card}") for i, card in enumerate(cards)]
    rows += [(1000 + i, "one of many and most of all of them " * 40) for i in range(20)]
    rows.append((5000, "part of 4111 1111 1111 1112"))
    assert by_id(pii.masked(spark.createDataFrame(rows, "doc_id long, text string")))[5000].text == rows[-1][1]
