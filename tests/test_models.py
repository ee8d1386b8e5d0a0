"""The default model ranks held-out customers well, every customer is scored once, and plans stay in the JVM."""

import datetime as dt

from pyspark.sql import functions as F

from tesoro.plans import activity, aml, models, risk


def test_model_quality_and_batch_scores(spark, sf001, tmp_path):
    model_dir = str(tmp_path / "model")
    report = models.credit_score_model(spark, sf001, model_dir).first()
    assert report["auc"] >= 0.65
    features = models.credit_features(spark, sf001)
    split = models.with_split(features).where(F.col("label").isNotNull())
    assert report["test_rows"] == split.where("is_test").count()
    assert report["train_rows"] == split.where("not is_test").count()
    scores = models.credit_score_batch(spark, sf001, model_dir, str(tmp_path / "scores"))
    assert scores.count() == features.count() == scores.select("customer_id").distinct().count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    by_country = models.credit_model_group_auc(spark, sf001, model_dir).collect()
    assert sum(r["customers"] for r in by_country) == report["test_rows"]


def test_group_lines_need_variation(spark):
    loans = spark.createDataFrame([("a", 10), ("a", 20), ("b", 5), ("c", 1), ("c", 3)],
                                  "customer_id string, days_past_due bigint")
    customers = spark.createDataFrame(
        [("a", "n", "Retail", "EC", None, None, 600, None, None, None, None),
         ("b", "n", "Retail", "EC", None, None, 700, None, None, None, None),
         ("c", "n", "PYME", "EC", None, None, 650, None, None, None, None)],
        "customer_id string, customer_name string, segment string, country_code string, country_name string, "
        "city string, credit_score bigint, risk_profile string, kyc_status string, acquisition_date date, "
        "relationship_manager string")
    got = {r["segment"]: r for r in models.group_lines(loans, customers).collect()}
    assert got["Retail"]["n"] == 3 and abs(got["Retail"]["slope"] - (-0.1)) < 1e-12
    assert got["PYME"]["slope"] is None and got["PYME"]["n"] == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_paths_have_no_python_stage(spark, sf001):
    for df in (risk.npl_metrics(spark, sf001), activity.branch_activity(spark, sf001),
               aml.aml_alerts_spike(spark, sf001), activity.tx_amount_quantiles(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clusters_hold_every_customer_once_and_repeat(spark, sf001):
    first = models.customer_clusters(spark, sf001).select("customer_id", "cluster")
    rows = dict(map(tuple, first.collect()))
    assert len(rows) == first.count() == models.credit_features(spark, sf001).count()
    assert set(rows.values()) == set(range(5))
    assert dict(map(tuple, models.customer_clusters(spark, sf001).select("customer_id", "cluster").collect())) == rows


def test_triage_counts_both_kinds_of_alerts(spark, tables):
    write, base = tables

    def tx(number, customer, day, amount, status="Aprobada"):
        return (f"TX-{number}", customer, "SUC-EC-0001", dt.date(2026, 1, day), amount, "Pago", "App",
                "Cuenta_Ahorros", "USD", status)

    spike = [tx(k, "a", k, 100.0 + k % 2) for k in range(1, 9)] + [tx(9, "a", 9, 50000.0)]
    split = [tx(10 + k, "b", k, 4000.0) for k in range(1, 4)]
    quiet = [tx(20 + k, "c", k, 4000.0, "Rechazada") for k in range(1, 4)]
    write("fact_transacciones", spike + split + quiet)
    write("dim_clientes", [(c, "n", "Retail", "EC", "Ecuador", "Quito", 600, "B", "Vigente", dt.date(2020, 1, 1), "m")
                           for c in "ac"])
    got = {r["customer_id"]: tuple(r)[1:] for r in aml.aml_alert_triage(spark, base).collect()}
    assert got == {"a": (1, 0, "Retail", "EC", "B", "Vigente"), "b": (0, 1, None, None, None, None)}
