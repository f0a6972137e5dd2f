"""Quality rules learned as a decision list.

Every document gets a handful of plain measures. From labelled documents,
sequential covering learns rules that reject junk: a rule grows by the
threshold condition that gains most, is pruned on documents kept aside, and
the documents it covers leave the table before the next rule is learned. The
result is an ordered list of conditions that a person can read, and it is
applied as one conditional expression.

Measures, statistics and the verdict are built-in column expressions; the
driver sees only counts per feature and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, row_key, rows_by_key, text_or_empty, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

#: What conditions may ask about, from the columns of `measures`.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "double(n_dup_lines)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}


def _repeated_words(words: str) -> str:
    """SQL: how many of the words lie in a window of `WINDOW` words that the text has twice.

    Each ``transform(array(x), v -> ...)[0]`` names an intermediate array, so
    that it is computed once. Windows are compared by 64-bit hash, and only
    texts with an equal pair sort theirs.
    """
    covered = (f"aggregate(transform(p, (i, j) -> least({WINDOW}, coalesce(get(p, j + 1) - i, {WINDOW}))), 0L, "
               "(n, x) -> n + x)")
    at = ("sort_array(transform(filter(s, (x, j) -> coalesce(get(s, j - 1).h = x.h, false) or "
          "coalesce(get(s, j + 1).h = x.h, false)), x -> x.i))")
    pairs = "sort_array(transform(h, (x, i) -> struct(x as h, i as i)))"
    count = f"transform(array({pairs}), s -> transform(array({at}), p -> {covered})[0])[0]"
    hashes = f"transform(sequence(1, size({words}) - {WINDOW - 1}), i -> xxhash64(slice({words}, i, {WINDOW})))"
    return (f"if(size({words}) <= {WINDOW}, 0L, transform(array({hashes}), "
            f"h -> if(size(array_distinct(h)) = size(h), 0L, {count}))[0])")


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document, on its whole text; a null text has no words.

    Columns: the id, the `row_key`, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``.
    """
    text = text_or_empty(text_col)
    without = lambda chars: F.length(F.translate("_text", chars, ""))
    words = f"split(trim(BOTH '{SPACES}' FROM _text), '[{SPACE}]+')".replace("\\", "\\\\")
    lines = rf"filter(split(_text, '\n'), x -> x rlike '[^{SPACE}]')".replace("\\", "\\\\")
    counts = f"transform(array({words}), w -> struct(if(w[0] = '', 0, size(w)) as n, {_repeated_words('w')} as r))[0]"
    duplicates = f"transform(array({lines}), l -> size(l) - size(array_distinct(l)))[0]"
    found = docs.select(F.col(id_col).alias("_doc"), *row_key(id_col, text_col), text.alias("_text")).select(
        "_doc", "_id", "_hash", F.expr(counts).alias("_words"), without(SPACES).alias("word_chars"),
        (F.length("_text") - without(SYMBOLS)).alias("n_symbols"), F.expr(duplicates).alias("n_dup_lines"),
        (F.length("_text") - without(CAPITALS)).alias("n_capitals"))
    return found.select(F.col("_doc").alias(id_col), "_id", "_hash", F.col("_words.n").cast("long").alias("n_words"),
                        F.col("word_chars").cast("long").alias("word_chars"),
                        F.col("n_symbols").cast("long").alias("n_symbols"),
                        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
                        F.col("_words.r").cast("long").alias("n_repeat_words"),
                        F.col("n_capitals").cast("long").alias("n_capitals"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or not above) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def keeps(rules: list[Rule]) -> Column:
    """The decision list over the columns of `measures`: false at the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    verdict = F
    for rule in rules:
        verdict = verdict.when(_holds(rule), False)
    return verdict.otherwise(True)


def learn_rules(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality",
                max_rules: int = 8, max_conditions: int = 3, thresholds: int = 24, min_precision: float = 0.95,
                min_covered: int = 5) -> list[Rule]:
    """Learn rejecting rules from labels (0: junk, 1: good; null labels are left out).

    All labelled rows count. Two thirds of them, drawn by a hash of the id,
    grow the rules and the rest prune them. A rule is accepted while it
    covers at least ``min_covered`` junk rows of the latter and
    ``min_precision`` of what it covers there is junk. Without such rules,
    or without labels of both kinds, the list is empty and keeps everything.
    """
    known = (labels.select(F.col(id_col).alias("_labelled"), F.col(good_col).cast("int").alias("_good"))
             .where("_labelled is not null and _good is not null").groupBy("_labelled").agg(F.min("_good").alias("_good")))
    names = list(FEATURES)
    rows = measured.join(known, F.col(id_col) == F.col("_labelled")).select(
        *[F.expr(FEATURES[n]).alias(n) for n in names], (F.col("_good") == 0).alias("_junk"),
        (F.pmod(F.xxhash64(F.lit("rules"), "_labelled"), F.lit(3)) == 0).alias("_aside"))
    rows = written(rows)
    cuts = rows.agg(*[F.percentile_approx(n, [i / thresholds for i in range(thresholds)], 1000).alias(n)
                      for n in names]).first()
    if cuts[0] is None:
        return []
    edges = {n: sorted(set(cuts[n])) for n in names}
    # Rows that agree in every interval are one row with a count from here on.
    interval = lambda n: F.size(F.filter(F.lit(edges[n]), lambda t: t < F.col(n))).cast("int").alias(n)
    cells = written(rows.select("_junk", "_aside", *[interval(n) for n in names])
                    .groupBy("_junk", "_aside", *names).count())

    def holds(rule: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for name, above, at in rule:
            out = out & (F.col(name) > at if above else F.col(name) <= at)
        return out

    def tally(left: DataFrame, rule) -> tuple[int, int]:
        got = left.where("_aside").where(holds(rule)).agg(F.sum(F.when(F.col("_junk"), F.col("count"))),
                                                         F.sum(F.when(~F.col("_junk"), F.col("count")))).first()
        return got[0] or 0, got[1] or 0

    found: list[list[tuple[str, bool, int]]] = []
    left = cells
    while len(found) < max_rules:
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < max_conditions:
            options = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("at")) for n in names]))
            seen = (left.where("not _aside").where(holds(rule)).select("_junk", "count", options.alias("o"))
                    .groupBy("o.name", "o.at").agg(F.sum(F.when(F.col("_junk"), F.col("count")).otherwise(0)).alias("p"),
                                                 F.sum(F.when(~F.col("_junk"), F.col("count")).otherwise(0)).alias("n"))
                    .orderBy("name", "at").collect())  # at most features x thresholds rows
            step = _best_condition(seen)
            if step is None:
                break
            rule.append(step)
        if not rule:
            break
        worth = lambda r: (lambda p, n: (p - n) / (p + n) if p + n else -1.0)(*tally(left, r))
        best = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))
        junk, good = tally(left, best)
        if junk < min_covered or junk < min_precision * (junk + good):
            break
        found.append(best)
        left = left.where(~holds(best))
    # Interval k of a feature holds the values above edge k - 1 and not above edge k.
    return [tuple(Condition(n, above, float(edges[n][at])) for n, above, at in rule) for rule in found]


def _best_condition(seen: list) -> tuple[str, bool, int] | None:
    """The condition with the largest information gain, from junk (p) and good (n) rows by interval."""
    best, gain = None, 1e-9
    for name in sorted({r["name"] for r in seen}):
        own = [(r["at"], r["p"], r["n"]) for r in seen if r["name"] == name]
        total_p, total_n = sum(p for _, p, _ in own), sum(n for _, _, n in own)
        if not total_p or not total_n:
            return None
        base = math.log2(total_p / (total_p + total_n))
        low_p = low_n = 0
        for at, p, n in own[:-1]:
            low_p, low_n = low_p + p, low_n + n
            for above, a, b in ((False, low_p, low_n), (True, total_p - low_p, total_n - low_n)):
                value = a * (math.log2(a / (a + b)) - base) if a else 0.0
                if value > gain:
                    best, gain = (name, above, at), value
    return best


def judged(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to written `measures`.

    Too short a text and one that repeats itself fail whatever the rules say.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & keeps(learn_rules(measured, labels, id_col)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject, all columns unchanged."""
    verdicts = judged(written(measures(docs)), labels)
    return rows_by_key(docs, written(verdicts.where("not kept").select("_id", "_hash").distinct()), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, by rules learned from the labelled ones."""
    measured = written(measures(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return judged(measured, spark.read.parquet(f"{data_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
