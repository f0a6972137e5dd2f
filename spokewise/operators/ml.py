"""Feature assembly, forest fitting and evaluation.

Features are assembled with built-in expressions so the same code serves the
feature-matrix report and the models: numeric inputs standardised with the
training rows' mean and population deviation (0 taken as 1), nominal inputs
one-hot over the training rows' values in code-point order (NULL its own
value, last; unseen values give all zeros), then ordinal codes as they are.
Training statistics are one broadcast row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .forest import Forest, ForestParams, grow_forest


def training_stats(train: DataFrame, numeric, nominal) -> DataFrame:
    """One row: mean and population sd of each numeric input, sorted distinct
    values and a has-NULL flag of each nominal input, over the training rows."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m_{c}"), F.stddev_pop(x).alias(f"_s_{c}")]
    for c in nominal:
        aggs += [F.array_sort(F.collect_set(c)).alias(f"_v_{c}"),
                 F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias(f"_null_{c}")]
    return train.agg(*aggs)


def assemble(df: DataFrame, stats: DataFrame, numeric, nominal, ordinal=(), ordinal_names=None,
             keep=()) -> DataFrame:
    """Add ``features`` (array<double>) and ``feature_names`` (array<string>).

    The names are the same on every row, so they are made once, in the row of statistics.
    """
    def label(c):
        return lambda v: F.concat(F.lit(f"{c}_"), v)

    zero = F.lit(0.0)
    names = [F.array(*[F.lit(c) for c in numeric]).cast("array<string>")]
    sizes = []
    for c in nominal:
        names += [F.transform(F.col(f"_v_{c}"), label(c)),
                  F.when(F.col(f"_null_{c}"), F.array(F.lit(f"{c}_null"))).otherwise(F.array().cast("array<string>"))]
        sizes.append((F.size(f"_v_{c}") + F.col(f"_null_{c}").cast("int")).alias(f"_n_{c}"))
    names.append(F.array(*[F.lit(n) for n in ordinal_names or ordinal]).cast("array<string>"))
    g = df.crossJoin(F.broadcast(stats.select("*", *sizes, F.concat(*names).alias("feature_names"))))

    parts = []
    if numeric:
        sd = {c: F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(F.lit(1.0)) for c in numeric}
        parts.append(F.array(*[(F.col(c).cast("double") - F.col(f"_m_{c}")) / sd[c] for c in numeric]))
    for c in nominal:
        n = F.col(f"_n_{c}")
        place = (F.when(F.col(c).isNotNull(), F.array_position(F.col(f"_v_{c}"), F.col(c)).cast("int"))
                 .when(F.col(f"_null_{c}"), n).otherwise(0))
        parts.append(F.when(place > 0, F.concat(F.array_repeat(zero, place - 1), F.array(F.lit(1.0)),
                                                F.array_repeat(zero, n - place))).otherwise(F.array_repeat(zero, n)))
    if ordinal:
        parts.append(F.array(*[F.col(c).cast("double") for c in ordinal]))
    return g.select(*df.columns, F.concat(*parts).alias("features"), "feature_names", *keep)


def fit_forest(train: DataFrame, label: str, task: str, params: ForestParams = ForestParams(),
               weight: str | None = None, inputs_per_node: int | None = None) -> Forest:
    """Fit a random forest on ``features``; ``task`` is regression or classification (labels 0 and 1).

    Any input may split a node of a regression tree, the square root of their
    number, chosen anew for each node, one of a classification tree.
    """
    rows = train.select("features", F.col(label).cast("double").alias("label"),
                        (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"))
    if task == "classification" and inputs_per_node is None:
        first = rows.select(F.size("features")).first()
        inputs_per_node = math.ceil(math.sqrt(first[0])) if first else None
    return grow_forest(rows, params, inputs_per_node, weighted=weight is not None)


def predict_regression(model: Forest, df: DataFrame, name: str = "prediction") -> DataFrame:
    return df.withColumn(name, model.predict("features"))


def predict_probability(model: Forest, df: DataFrame, name: str = "probability_1") -> DataFrame:
    """Probability of class 1: the mean over the trees of its share in a row's leaf."""
    return df.withColumn(name, model.predict("features"))


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, mean absolute error and R^2 = 1 - SSE / SST (NULL when SST is 0)."""
    a, p = F.col(actual), F.col(predicted)
    # One pass, so that a model scores every row once.
    m = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(a - p)).alias("mae"),
                   F.sum((a - p) * (a - p)).alias("_sse"), (F.var_pop(a) * F.count(a)).alias("_sst"))
    return m.select("rows", "mae", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def classification_report(scored: DataFrame, label: str, predicted: str, classes=(0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    support-weighted averages. A zero denominator gives 0."""
    y, yhat = F.col(label), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        aggs += [F.count_if((y == c) & (yhat == c)).alias(f"tp{c}"), F.count_if(yhat == c).alias(f"pp{c}"),
                 F.count_if(y == c).alias(f"sup{c}")]
    s = scored.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    cols = {}
    for c in classes:
        p = ratio(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = ratio(F.col(f"tp{c}"), F.col(f"sup{c}"))
        cols[c] = (p, r, F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)), F.col(f"sup{c}"))
    k = float(len(classes))
    n = F.col("n")
    acc = ratio(sum(F.col(f"tp{c}") for c in classes), n)
    rows = [F.struct(F.lit(str(c)).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                     sup.cast("bigint").alias("support")) for c, (p, r, f, sup) in cols.items()]
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"), n.alias("support")))
    macro = [sum(cols[c][i] for c in classes) / k for i in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"),
                         macro[1].alias("recall"), macro[2].alias("f1"), n.alias("support")))
    weighted = [ratio(sum(cols[c][i] * cols[c][3] for c in classes), n) for i in range(3)]
    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"),
                         weighted[1].alias("recall"), weighted[2].alias("f1"), n.alias("support")))
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def importance_table(spark, model, names: list[str], k: int, rename: dict | None = None) -> DataFrame:
    """Top-k impurity importances (normalised to sum 1), ties by feature name."""
    rename = rename or {}
    scores = model.importances.tolist()
    rows = [(rename.get(n, n), float(s)) for n, s in zip(names, scores)]
    df = spark.createDataFrame(rows, "feature string, importance_score double")
    return df.orderBy(F.desc("importance_score"), "feature").limit(k)
