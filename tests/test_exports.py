from spokewise.plans import exports

EXPECTED_COLUMNS = {
    "q2_revenue_forecast": ["quantity", "discount", "list_price", "month", "quarter", "day_of_week", "year",
                            "store_name", "category_name", "state", "order_status", "order_date", "actual_revenue",
                            "predicted_revenue"],
    "q2_adf_test": ["Metric", "Value", "Is_Stationary", "stationary"],
    "q2_acf_pacf": ["lag", "acf_value", "pacf_value"],
    "q2_forecast_viz": ["order_date", "actual_revenue", "predicted_revenue", "type"],
    "q2_feature_importance": ["feature", "importance_score"],
    "q3_churn_predictions": ["customer_name", "total_orders", "total_revenue", "avg_revenue", "avg_discount",
                             "avg_quantity", "days_since_order", "favourite_category", "favourite_state", "churned",
                             "churn_probability", "churn_risk"],
    "q3_high_risk_customers": ["customer_name", "total_orders", "total_revenue", "avg_discount", "days_since_order",
                               "churn_probability", "favourite_category", "favourite_state", "risk_reason"],
    "q3_churn_drivers": ["feature", "importance_score"],
    "q3_retention_playbook": ["trigger_condition", "recommended_action", "priority"],
    "q4_portfolio_master": ["product_name", "category_name", "brand_name", "total_revenue", "units_sold",
                            "avg_discount", "avg_list_price", "order_count", "stock_action", "high_value",
                            "revenue_per_unit", "restock_priority"],
    "q4_reorder_priority": ["product_name", "category_name", "brand_name", "total_revenue", "units_sold",
                            "avg_discount", "order_count", "urgency_score"],
    "q4_drop_candidates": ["product_name", "category_name", "brand_name", "total_revenue", "units_sold",
                           "avg_discount", "order_count", "drop_reason"],
    "q4_decision_matrix": ["product_name", "category_name", "brand_name", "total_revenue", "avg_discount",
                           "stock_action", "units_sold", "bubble_size"],
}


def test_all_thirteen_tables_are_written_with_their_columns(spark, sf_dir, tmp_path):
    out = exports.export_analyses(spark, sf_dir, str(tmp_path / "out")).collect()
    assert sorted(r.table_name for r in out) == sorted(EXPECTED_COLUMNS)
    for r in out:
        header = spark.read.option("header", "true").csv(r.path).columns
        assert header == EXPECTED_COLUMNS[r.table_name], r.table_name
    rows = {r.table_name: r.rows for r in out}
    assert rows["q2_acf_pacf"] == 31 and rows["q2_adf_test"] == 5 and rows["q3_retention_playbook"] == 3
    assert rows["q2_forecast_viz"] == rows["q2_revenue_forecast"] + 30
