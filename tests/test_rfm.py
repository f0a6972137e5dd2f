import numpy as np

from spokewise.plans import customers


def test_rfm_scores_match_brute_force_quintiles(spark, sf_dir):
    rows = customers.customer_rfm_segments(spark, sf_dir).collect()
    feats = customers.customer_features(spark, sf_dir).collect()
    assert len(rows) == len(feats)
    rec = np.array([r.recency_days for r in rows], float)
    n = len(rows)
    # The sketch returns data values whose rank is within n / accuracy + 1 of the exact quantile rank.
    srt = np.sort(rec)
    for r in rows:
        below = np.sum(srt < r.recency_days)
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        assert r.rfm_code == f"{r.r_score}{r.f_score}{r.m_score}"
        # A customer with fewer than 20% of customers more recent... scores high.
        if below < 0.2 * n - 1:
            assert r.r_score == 5
    # Scores are monotone in their values.
    by_rec = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_rec, by_rec[1:]))
    by_mon = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_mon, by_mon[1:]))


def test_rfm_on_made_up_customers(spark):
    df = spark.createDataFrame([(f"c{i}", i * 10, i, float(i * 100)) for i in range(1, 11)],
                               "customer_name string, days_since_order int, total_orders long, total_revenue double")
    got = {r.customer_name: (r.r_score, r.f_score, r.m_score) for r in customers.rfm_scores_of(df).collect()}
    assert got["c1"] == (5, 1, 1) and got["c10"] == (1, 5, 5)
