"""Personal data in texts: plain forms, and what their surroundings give away.

E-mail addresses, IP addresses, payment cards and phone numbers in their plain
forms are found by pattern and check digit. They then serve as seeds: the word before or
after an entity is a lexical pattern for entities of its kind, and patterns and
instances form a graph over the whole collection. Patterns that mostly extract
known entities raise the score of the other things they extract, those in turn
count for further patterns, and after a few rounds the high-confidence patterns
mark identifiers that no plain form covers, such as phone numbers without a
country code. Of its form, an identifier only needs what its kind cannot lack.

All steps are built-in column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, row_key, sized, text_or_empty, written

KINDS = ("email", "ip", "card", "phone")

#: Plain forms. Possessive quantifiers and the look-behind keep the search
#: linear on long runs of letters or digits without changing what is found.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this cannot hold a valid match of the form.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
_AT, _DOT = (rf"\x20?[\[({{]\x20?(?i:{word})\x20?[\])}}]\x20?" for word in ("at", "dot"))
#: What may be an identifier when its surroundings say so: a number of seven digits or more, and an
#: address whose host has no dot or whose signs are spelled out.
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z+]|[0-9A-Za-z]-|[0-9]\.)\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,29}(?![0-9A-Za-z@])",
    "address": rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)*+",
}
CANDIDATE_NEEDS = {"number": "[0-9](?:[ ()./-]{0,2}[0-9]){6}", "address": f"@|{_AT}"}
_QUAD = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"
#: The least that a candidate of each kind looks like.
LOOKS = {
    "email": "[A-Za-z]",
    "ip": f"^{_QUAD}",
    "card": rf"^(?!{_QUAD})[0-9](?:[^0-9A-Za-z]*[0-9]){{11,18}}$",
    "phone": rf"^(?!{_QUAD})[^0-9A-Za-z]*(?:[0-9][^0-9A-Za-z]*){{7,15}}$",
}

MIN_CONFIDENCE = 0.9
MIN_KNOWN = 5
#: Of all places where a trusted word stands, the least share that has an identifier next to it.
MIN_SHARE = 0.1
ROUNDS = 3
CONTEXT_CHARS = 40

_SPAN = "array<struct<start:int,end:int,value:string>>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(pattern: str, needs: str) -> Column:
    """Start, end (exclusive, in code points) and text of every match in ``_text``."""
    p = _quoted(pattern)
    found = (f"aggregate(arrays_zip(regexp_extract_all(_text, {p}, 0), split(_text, {p})), "
             f"struct(0 as at, cast(array() as {_SPAN}) as found), (a, x) -> if(x['0'] is null, a, "
             "struct(a.at + length(x['1']) + length(x['0']) as at, concat(a.found, array(struct("
             "a.at + length(x['1']) as start, a.at + length(x['1']) + length(x['0']) as end, x['0'] as value))) "
             "as found)), a -> a.found)")
    return F.when(F.col("_text").rlike(needs), F.expr(found)).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of this form has to pass."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {"email": lambda s: F.lit(True),
            "ip": lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
            "phone": lambda s: F.length(digits(s)).between(10, 15)}[kind]


def _tagged(spans: Column, kind: str | None) -> Column:
    order = KINDS.index(kind) if kind else len(KINDS)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def plain_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the `row_key`, ``spans`` (the plain forms) and ``hints`` for `discovered`.

    Spans are sorted by start, kind (place in `KINDS`) and end. A null text has none.
    """
    rows = docs.select(F.col(id_col).alias("_doc"), *row_key(id_col, text_col), text_or_empty(text_col).alias("_text"))
    plain = [_tagged(F.filter(_matches(FORMS[k], NEEDS[k]), _valid(k)), k) for k in KINDS]
    rows = rows.select("*", F.array_sort(F.concat(*plain)).alias("_plain"),
                       F.concat(*[_tagged(_matches(CANDIDATES[c], CANDIDATE_NEEDS[c]), None) for c in CANDIDATES])
                       .alias("_more"))
    inside = lambda c: F.exists("_plain", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    before = lambda s: F.substring(F.col("_text"), F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                   F.least(s["start"], F.lit(CONTEXT_CHARS)))
    after = lambda s: F.substring(F.col("_text"), s["end"] + 1, F.lit(CONTEXT_CHARS))
    word = lambda text, form: F.lower(F.nullif(F.regexp_extract(text, form, 1), F.lit("")))
    hint = lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.xxhash64(s["value"]).alias("instance"),
        F.array_compact(F.array(*[F.when((s["kind"] == i) | s["value"].rlike(LOOKS[k]), i)
                                  for i, k in enumerate(KINDS)])).alias("fits"),
        word(before(s), f"([^{SPACE}]*)[{SPACE}]*$").alias("before"),
        word(after(s), rf"^[^\p{{L}}\p{{N}}{SPACE}]*[{SPACE}]*([^{SPACE}]*)").alias("after"))
    return rows.select(
        F.col("_doc").alias(id_col), "_id", "_hash",
        F.transform("_plain", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                 s["end"].alias("end"))).alias("spans"),
        F.transform(F.concat("_plain", F.filter("_more", lambda c: ~inside(c))), hint).alias("hints"))


def discovered(found: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE,
               min_known: int = MIN_KNOWN, texts: DataFrame | None = None, min_share: float = MIN_SHARE) -> DataFrame:
    """Further spans that high-confidence patterns extract, from written `plain_spans`.

    One row per document that has any: ``_id``, ``_hash`` and ``more``. A
    pattern is a word before or after with a kind, and is judged by the distinct
    instances that could be of this kind, so copied texts prove nothing. It is
    trusted if their scores add up to ``min_known`` and average
    ``min_confidence``. With ``texts`` (one column), it must also stand next to
    such instances in ``min_share`` of all its places there, which common words
    like "of" never do. The word after counts only where the word before does
    not clearly belong to something else.
    """
    unknown = len(KINDS)
    pattern = ["side", "word", "as_kind"]
    hints = written(found.select("_id", "_hash", F.explode("hints").alias("h")).select("_id", "_hash", "h.*"))
    edges = written(
        hints.select("instance", "kind", "fits", F.explode(F.create_map(F.lit("before"), "before", F.lit("after"), "after"))
                     .alias("side", "word")).where("word is not null")
        .select("side", "word", "instance", "kind", F.explode("fits").alias("as_kind"))
        .groupBy(*pattern, "instance").agg(F.min("kind").alias("kind")))
    seed = (F.col("kind") == F.col("as_kind")).cast("double")
    scored = edges.withColumn("score", seed)
    for turn in range(rounds):
        # A word met with one instance only says nothing about it.
        patterns = written(scored.groupBy(*pattern).agg(
            F.avg("score").alias("confidence"), F.sum("score").alias("known"), F.count("*").alias("met")).where("met > 1"))
        if turn == rounds - 1:
            break
        # An instance is as likely as its patterns are on average.
        likely = written(edges.where(F.col("kind") == unknown).join(sized(patterns), pattern)
                         .groupBy("instance", "as_kind").agg(F.avg("confidence").alias("likely")))
        scored = edges.join(sized(likely), ["instance", "as_kind"], "left").withColumn(
            "score", F.when(F.col("kind") < unknown, seed).otherwise(F.coalesce("likely", F.lit(0.0))))
    trusted = (F.col("confidence") >= min_confidence) & (F.col("known") >= min_known)
    refuted = (F.col("confidence") <= 1 - min_confidence) & (F.col("met") >= min_known)
    judged = written(patterns.where(trusted | refuted).select(*pattern, "confidence", trusted.alias("trusted")))
    if texts is not None:
        judged = written(_telling(judged, hints, texts, min_share))
    by = {side: sized(written(judged.where(F.col("side") == side).select(
        F.col("word").alias(side), "as_kind", F.struct("trusted", "confidence").alias(f"by_{side}"))))
        for side in ("before", "after")}
    verdict = F.coalesce("by_before", "by_after")
    return (hints.where(F.col("kind") == unknown)
            .select("_id", "_hash", "start", "end", "before", "after", F.explode("fits").alias("as_kind"))
            .join(by["before"], ["before", "as_kind"], "left").join(by["after"], ["after", "as_kind"], "left")
            .where(verdict["trusted"]).groupBy("_id", "_hash", "start", "end")
            .agg(F.max_by("as_kind", F.struct(verdict["confidence"], -F.col("as_kind"))).alias("kind"))
            .groupBy("_id", "_hash").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("more")))


def _telling(judged: DataFrame, hints: DataFrame, texts: DataFrame, min_share: float) -> DataFrame:
    """``judged`` without trusted patterns whose word mostly stands elsewhere."""
    words = sized(written(judged.where("trusted").select("word").distinct()))
    stands = texts.select(F.explode(F.split(F.lower(texts.columns[0]), f"[{SPACE}]+")).alias("word"))
    places = stands.join(words, "word").groupBy("word").agg(F.count(F.lit(1)).alias("places"))
    near = (hints.select("fits", F.explode(F.create_map(F.lit("before"), "before", F.lit("after"), "after")).alias("side", "word"))
            .join(words, "word").select("side", "word", F.explode("fits").alias("as_kind"))
            .groupBy("side", "word", "as_kind").agg(F.count(F.lit(1)).alias("near")))
    rare = written(near.join(places, "word").where(F.col("near") < min_share * F.col("places")).select("side", "word", "as_kind"))
    return judged.join(sized(rare.withColumn("trusted", F.lit(True))), ["side", "word", "as_kind", "trusted"], "left_anti")


def all_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the `row_key`, ``plain`` and ``spans``, the plain forms with what was discovered."""
    found = written(plain_spans(docs, id_col, text_col))
    more = written(discovered(found, texts=docs.select(text_or_empty(text_col).alias("_text"))))
    return found.join(sized(more), ["_id", "_hash"], "left").select(
        id_col, "_id", "_hash", F.col("spans").alias("plain"),
        F.array_sort(F.concat("spans", F.coalesce("more", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))))
        .alias("spans"))


def masked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; other columns unchanged.

    Of overlapping spans the first names the mask, which covers them all.
    Texts without spans, null ones included, stay as they are.
    """
    spans = all_spans(docs, id_col, text_col).where("size(spans) > 0").select("_id", "_hash", "spans")
    spans = written(spans.dropDuplicates(["_id", "_hash"])).select(
        F.col("_id").alias("_span_row_id"), F.col("_hash").alias("_span_row_hash"), F.col("spans").alias("_span_list"))
    key_id, key_hash = row_key(id_col, text_col)
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), names[s["kind"]])
        return F.struct(F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    clean = F.aggregate("_span_list", start, step,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = docs.join(sized(spans), (key_id == F.col("_span_row_id")) & (key_hash == F.col("_span_row_hash")), "left")
    return joined.select(*[F.when(F.col("_span_list").isNull(), text).otherwise(clean).alias(c) if c == text_col
                           else F.col(f"`{c}`") for c in docs.columns])


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place of personal data in every document."""
    found = all_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(plain, s -> s.kind = {i})) as long)").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("plain"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
