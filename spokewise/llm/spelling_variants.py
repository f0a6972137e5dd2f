"""Spelling variants: every word's neighbours at one edit, and the form it stands for.

Near words are found through an index of grams of different lengths. A gram
starts at every character of a word and grows until few words have it, so
frequent beginnings are told apart by longer grams, and rare ones stay short.
One edit affects no two grams that do not overlap. For each word it is thus
enough to merge the lists of two such grams, the pair with the shortest lists:
every neighbour has at least one of the two. A comparison of the words follows.

The grams that are frequent are the dictionary that every task holds. It has a
bounded size, however many words there are: with more words, a gram has to be
on more of them to count as frequent.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ships_with_tasks, sized, text_or_empty, written

ships_with_tasks(__name__)

#: Letters of the Latin alphabets; two signs among them count as letters too.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word stands for a near word that is at least so many times as frequent.
FORM_RATIO = 2

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
#: Grams on more words than this are extended by one more character.
LIST_WORDS = 16
#: The dictionary holds at most this many grams of each length.
DICTIONARY_GRAMS = 100_000

_COUNTED_AT_ONCE = 200_000
_LONG_TEXT = 1 << 20
_START, _END = "\x02", "\x03"


def _tally(batches, found_in, names: list[str]):
    """Counts what ``found_in`` yields, handing on partial counts before they take much memory."""
    counts: Counter = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            counts.update(found_in(*row))
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = WORD, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of all texts and how often they occur, as ``word``, ``n``.

    Words are maximal runs of ``pattern`` with A to Z lower-cased; other
    letters keep their case. Those shorter than ``min_length`` code points or
    rarer than ``min_count`` are left out. A null text has no words.
    """
    def count(batches):
        run = re.compile(pattern)

        def words(text: str):
            if len(text) > _LONG_TEXT:
                return (m[0] for m in run.finditer(text))
            return run.findall(text)

        return _tally(batches, words, ["word", "n"])

    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .where(F.length("word") >= min_length)
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _marked(word: str | Column):
    return F.concat(F.lit(_START), word, F.lit(_END)) if isinstance(word, Column) else f"{_START}{word}{_END}"


def frequent_grams(words: DataFrame, longest: int = LONGEST_GRAM, list_words: int = LIST_WORDS,
                   dictionary_grams: int = DICTIONARY_GRAMS) -> tuple[dict[str, int], int]:
    """Grams that occur more often than a limit, with their counts, and this limit."""
    def count(batches):
        def grams(word: str):
            text = _marked(word)
            return [text[i:i + k] for k in range(SHORTEST_GRAM, longest + 1) for i in range(len(text) - k + 1)]

        return _tally(batches, grams, ["gram", "n"])

    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    # No length has more grams than there are places, so no more than dictionary_grams of them can exceed this.
    limit = max(list_words, -(-letters // dictionary_grams))
    found = (words.select("word").mapInArrow(count, "gram string, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > limit))
    return {r["gram"]: r["n"] for r in found.collect()}, limit


def decompose(word: str, frequent: dict[str, int], limit: int, longest: int) -> tuple[list[int], int, int]:
    """The size of the gram at each place of the marked word, and the places of the two grams to look up.

    A gram depends on no character outside it. So an edit outside a gram leaves
    it in the word, if at a shifted place.
    """
    text = _marked(word)
    sizes, costs = [], []
    for start in range(len(text) - 1):
        end = start + SHORTEST_GRAM
        count = frequent.get(text[start:end])
        while count and end < len(text) and end - start < longest:
            end += 1
            count = frequent.get(text[start:end])
        sizes.append(end - start)
        costs.append(count or limit)
    best = (float("inf"), 0, 0)
    later = [(float("inf"), 0)] * (len(text) + 1)
    for start in reversed(range(len(sizes))):
        cost, right = later[start + sizes[start]]
        best = min(best, (costs[start] + cost, start, right))
        later[start] = min(later[start + 1], (costs[start], start))
    return sizes, best[1], best[2]


def letter_bits(word: str) -> int:
    """One bit for each letter that the word has an odd number of times; an edit changes two at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - ((bits >> 63) << 64)


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, list_words: int = LIST_WORDS,
               dictionary_grams: int = DICTIONARY_GRAMS) -> DataFrame:
    """Every ordered pair of words that are one inserted, deleted or replaced code point apart.

    ``words`` is a written table of distinct ``word`` and ``n``, each of at
    least ``min_length`` code points, which has to be 2 or more. Returns
    ``word``, ``near`` and the count ``near_n`` of the near word.
    """
    if min_length < 2:
        raise ValueError(f"words need 2 code points or more, not {min_length}")
    # Grams no longer than the shortest word leave room for a second one beside any gram.
    longest = min(LONGEST_GRAM, min_length)
    frequent, limit = frequent_grams(words, longest, list_words, dictionary_grams)
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches):
        for batch in batches:
            word = batch.column(0)
            sizes, left, right = zip(*(decompose(w, shared.value, limit, longest) for w in word.to_pylist())) \
                if len(word) else ((), (), ())
            bits = pa.array(map(letter_bits, word.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [word, batch.column(1), bits, pa.array(sizes, pa.list_(pa.int32())), pa.array(left, pa.int32()),
                 pa.array(right, pa.int32())], ["word", "n", "bits", "sizes", "left", "right"])

    parts = written(words.select("word", "n").mapInArrow(
        cut, "word string, n long, bits long, sizes array<int>, left int, right int"))

    def gram(at: Column) -> Column:
        return F.substring(_marked(F.col("word")), at + 1, F.get("sizes", at))

    length = F.length("word")
    index = (parts.select("word", "n", "bits", "sizes", F.posexplode("sizes").alias("at", "_size"))
             .select(F.xxhash64(gram(F.col("at")), "at", length).alias("_list"), F.col("word").alias("near"),
                     F.col("n").alias("near_n"), F.col("bits").alias("near_bits")))
    # The left gram of a neighbour stands as far from the start of the word, the right one as far from its end.
    lists = [F.struct(F.xxhash64(gram(F.col(side)), F.col(side) + (shift if side == "right" else 0), length + shift)
                      .alias("list"), F.lit(side == "right").alias("is_right"))
             for side in ("left", "right") for shift in (-1, 0, 1)]
    wanted = (parts.select("word", "bits", gram(F.col("left")).alias("_left"), (F.col("left") + 1).alias("_at"),
                           F.explode(F.array(*lists)).alias("_l"))
              .select("word", "bits", "_left", "_at", F.col("_l.list").alias("_list"), F.col("_l.is_right").alias("_right")))
    # Who has both grams is in two lists; the left one counts.
    seen = F.substring(_marked(F.col("near")), F.col("_at"), F.length("_left")) == F.col("_left")
    return (wanted.join(index, "_list")
            .where((F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 2)
                   & (F.levenshtein("word", "near", 1) == 1) & ~(F.col("_right") & seen))
            .select("word", "near", "near_n"))


def roots(links: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word until one has none: ``word``, ``root``.

    ``links`` has the words with a form, and no cycles. Every pass doubles the
    steps that are taken, so a chain of a thousand forms takes ten passes.
    """
    found = written(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = sized(found.select(F.col("word").alias("root"), F.col("root").alias("_next")))
        step = written(found.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        found = step.select("word", "root")
        if step.where("_moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Group words by the spelling they most likely stand for.

    ``words`` has distinct ``word`` and their count ``n``, as `word_counts`
    returns them. A word's form is its most frequent near word (the first in
    code-point order of equally frequent ones), if that is at least
    ``form_ratio`` times as frequent as the word itself, else null; its root is
    what following the forms leads to, itself if it has no form. Rows with a
    null or shorter word are left out. Returns word, form, root, n, n_near and
    form_n.
    """
    if form_ratio < 2:
        raise ValueError(f"form_ratio must be 2 or more, not {form_ratio}")
    words = written(words.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= min_length))
    near = near_words(words, min_length)
    none = F.lit(None)
    counted = near.select("word", none.cast("long").alias("n"), F.struct((-F.col("near_n")).alias("less"), "near").alias("to"))
    own = words.select("word", "n", none.cast(counted.schema["to"].dataType).alias("to"))
    best = counted.unionByName(own).groupBy("word").agg(
        F.max("n").alias("n"), F.count("to").alias("n_near"), F.min("to").alias("_best"))
    is_form = -F.col("_best.less") >= form_ratio * F.col("n")
    forms = written(best.select("word", F.when(is_form, F.col("_best.near")).alias("form"), "n", "n_near",
                                F.when(is_form, -F.col("_best.less")).alias("form_n")))
    linked = roots(forms.where("form is not null"))
    return (forms.join(sized(linked), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
