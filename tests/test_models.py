
from spokewise.plans import customers, models, portfolio


def test_churn_predictions_laws(spark, sf_dir):
    pred = models.churn_predictions(spark, sf_dir).collect()
    feats = {r.customer_name: r for r in customers.customer_features(spark, sf_dir).collect()}
    assert len(pred) == len(feats)
    for r in pred:
        assert 0.0 <= r.churn_probability <= 1.0
        assert r.churned == int(r.days_since_order > 365)
        p = r.churn_probability
        band = "High" if p > 0.66 else "Medium" if p > 0.33 else "Low" if p > 0 else None
        assert r.churn_risk == band
        assert r.total_orders == feats[r.customer_name].total_orders


def test_high_risk_and_retention(spark, sf_dir):
    pred = {r.customer_name: r for r in models.churn_predictions(spark, sf_dir).collect()}
    high = models.high_risk_customers(spark, sf_dir).collect()
    assert {r.customer_name for r in high} == {k for k, v in pred.items() if v.churn_risk == "High"}
    for r in high:
        want = ("No recent orders" if r.days_since_order > 365
                else "Low engagement" if r.total_orders < 3 else "Multiple factors")
        assert r.risk_reason == want
    acts = models.retention_actions(spark, sf_dir).collect()
    fixed = {(r.customer_name, r.trigger_condition) for r in acts if r.trigger_condition != "churn_probability > 0.75"}
    want = {(k, "days_since_order > 180") for k, v in pred.items() if v.days_since_order > 180}
    want |= {(k, "avg_discount > 0.2") for k, v in pred.items() if v.avg_discount > 0.2}
    assert fixed == want


def test_retention_rules_are_strict(spark):
    df = spark.createDataFrame([("a", 181, 0.76, 0.21), ("b", 180, 0.75, 0.20)],
                               "customer_name string, days_since_order int, churn_probability double, "
                               "avg_discount double")
    got = models.retention_actions_of(df).collect()
    assert sorted(r.recommended_action for r in got) == ["Bundle offer", "Personal outreach", "Win-back email"]
    assert {r.customer_name for r in got} == {"a"}


def test_churn_report_and_drivers(spark, sf_dir):
    rep = {r.label: r for r in models.churn_model_report(spark, sf_dir).collect()}
    split = customers.customer_split(spark, sf_dir).filter("role = 'test'")
    counts = {r.churned: r["count"] for r in split.groupBy("churned").count().collect()}
    assert rep["0"].support == counts.get(0, 0) and rep["1"].support == counts.get(1, 0)
    assert rep["accuracy"].support == sum(counts.values())
    drv = models.churn_drivers(spark, sf_dir).collect()
    assert 0 < len(drv) <= 12 and len({r.feature for r in drv}) == len(drv)
    assert all(a.importance_score >= b.importance_score for a, b in zip(drv, drv[1:]))


def test_value_model_report_and_drivers(spark, sf_dir):
    rep = {r.label: r for r in models.product_value_model_report(spark, sf_dir).collect()}
    split = portfolio.product_split(spark, sf_dir).filter("role = 'test'")
    assert rep["accuracy"].support == split.count()
    drv = models.product_value_drivers(spark, sf_dir).collect()
    names = {r.feature for r in drv}
    assert len(drv) <= 12 and all(n in portfolio.NUMERIC_FEATURES or n.startswith(("category_name_", "brand_name_"))
                                  for n in names)


def test_classifiers_beat_the_majority_class_on_held_out_rows(spark, sf_dir):
    churn = {r.label: r for r in models.churn_model_report(spark, sf_dir).collect()}
    n = churn["accuracy"].support
    majority = max(churn["0"].support, churn["1"].support) / n
    assert churn["accuracy"].f1 >= majority
    value = {r.label: r for r in models.product_value_model_report(spark, sf_dir).collect()}
    n = value["accuracy"].support
    majority = max(value["0"].support, value["1"].support) / n
    assert value["accuracy"].f1 >= majority


def test_revenue_holdout_quality(spark, sf_dir):
    m = models.revenue_holdout_metrics(spark, sf_dir).first()
    frame_rows = sum(1 for _ in models.revenue_frame(spark, sf_dir).select("order_id").collect())
    assert m.test_rows == -(-frame_rows // 5) and m.train_rows + m.test_rows == frame_rows
    assert m.mae >= 0 and m.r2 > 0.5
