"""Hand-written boundary cases of the classifiers, schedule rules, lookups and ratios."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tesoro.functions.classify import dpd_bucket, dpd_status, restore_case
from tesoro.plans import dataset, governance, quality, risk


def _loan(loan_id, dpd=0, bucket="Al_Dia", bal=100.0, orig=100.0, rate=0.1, cc="EC", cust="C1",
          disb=dt.date(2024, 1, 1), mat=dt.date(2024, 12, 26), product="Consumo", payment=8.5, status="Vigente"):
    return (loan_id, cust, product, disb, mat, orig, bal, payment, dpd, bucket, status, rate, cc)


def test_bucket_and_status_boundaries(spark):
    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91, None]
    df = spark.createDataFrame([(d,) for d in days], "d bigint")
    got = [(r[0], r[1]) for r in df.select(dpd_bucket("d"), dpd_status("d")).collect()]
    assert got == [(None, None), ("Al_Dia", "Vigente"), ("1-30", "Vigente"), ("1-30", "Vigente"),
                   ("31-60", "Vencido"), ("31-60", "Vencido"), ("61-90", "Vencido"), ("61-90", "Vencido"),
                   ("Mayor_90", "Castigado"), (None, None)]


def test_case_restoration_keeps_pyme_upper(spark):
    df = spark.createDataFrame([("pyme",), ("RETAIL",), ("Otro",), (None,)], "s string")
    got = [r[0] for r in df.select(restore_case("s", ["Retail", "PYME", "Corporativo", "Premium"])).collect()]
    assert got == ["PYME", "Retail", "Otro", None]


def test_npl_ratio_example_and_zero_balance(spark):
    loans = spark.createDataFrame([
        _loan("L1", dpd=91, bal=100.0), _loan("L2", dpd=90, bal=300.0),
        _loan("L3", dpd=120, bal=0.0, cc="PE"), _loan("L4", dpd=-3, bal=50.0, cc="BO")],
        "loan_id string, customer_id string, product_type string, disbursement_date date, maturity_date date, "
        "original_amount double, outstanding_balance double, monthly_payment double, days_past_due bigint, "
        "dpd_bucket string, status string, interest_rate double, country_code string")
    out = {r["country_code"]: r for r in risk.npl_by(loans, "country_code").collect()}
    assert out["EC"]["npl_ratio"] == 0.25 and out["EC"]["arrears_ratio"] == 1.0
    assert out["PE"]["npl_ratio"] is None
    assert out["BO"]["arrears_ratio"] == 0.0


def test_schedule_and_loan_rules(spark, tables):
    write, base = tables
    write("fact_cartera_creditos", [
        _loan("BANK-EC-CON-000001"),                                    # 360 days = 12 months
        _loan("BANK-EC-CON-000002", bal=120.0, orig=100.0),             # 1.2x exactly: not excess
        _loan("BANK-EC-CON-000003", bal=120.01, orig=100.0),            # excess
        _loan("BANK-EC-CON-000004", rate=None),
        _loan("BANK-EC-CON-000005", rate=float("nan")),
        _loan("BANK-EC-CON-000006", mat=dt.date(2023, 7, 5)),           # maturity before disbursement
        _loan("BANK-EC-CON-000007", dpd=45, bucket="1-30"),
    ])
    sched = {r["loan_id"]: r for r in risk.loan_schedule_check(spark, base).collect()}
    assert sched["BANK-EC-CON-000001"]["term_months"] == 12 and sched["BANK-EC-CON-000001"]["payment_ok"]
    assert not sched["BANK-EC-CON-000006"]["term_ok"]
    assert not sched["BANK-EC-CON-000003"]["balance_ok"]
    rules = sorted((r["loan_id"][-1], r["rule"]) for r in quality.dq_loan_violations(spark, base).collect())
    assert rules == [("3", "excess_balance"), ("4", "null_rate"), ("5", "null_rate"), ("6", "maturity_order"),
                     ("7", "bucket_mismatch")]


def test_score_range_bounds(spark, tables):
    write, base = tables
    rows = [(f"BANK-EC-CLI-00000{i}", f"n{i}", "Retail", "EC", "Ecuador", "c", s, "A", "Vigente",
             dt.date(2015, 1, 1), "m (EC)") for i, s in enumerate([299, 300, 850, 851, None])]
    write("dim_clientes", rows)
    flagged = sorted(r["credit_score"] for r in quality.dq_customer_violations(spark, base).collect()
                     if r["rule"] == "score_range")
    assert flagged == [299, 851]


def test_lookup_defaults_case_sensitive(spark, tables):
    write, base = tables
    write("dim_clientes", [
        ("BANK-EC-CLI-000001", "n", "pyme", "EC", "Ecuador", "c", 600, "C", "Vigente", dt.date(2012, 1, 1), "m"),
        ("BANK-EC-CLI-000002", "n", "PYME", None, "Ecuador", "c", 600, "C", "Vigente", dt.date(2012, 1, 1), "m"),
    ])
    write("dim_paises", [("EC", "Ecuador", ["c"], (-5.0, 1.0), (-81.0, -75.0), 24, 210.0, 1.1, 0.038)])
    got = {r["customer_id"][-1]: r for r in dataset.lookup_defaults(spark, base).collect()}
    assert (got["1"]["active_days_per_30"], got["1"]["base_amount"], got["1"]["amount_multiplier"]) == (8.0, 350.0, 1.1)
    assert (got["2"]["active_days_per_30"], got["2"]["base_amount"], got["2"]["amount_multiplier"]) == (15.0, 5000.0, 1.0)


def test_row_security_denies_null_and_unknown(spark):
    loans = spark.createDataFrame([_loan("L1", cc="EC"), _loan("L2", cc=None), _loan("L3", cc="PE")],
                                  "loan_id string, customer_id string, product_type string, disbursement_date date, "
                                  "maturity_date date, original_amount double, outstanding_balance double, "
                                  "monthly_payment double, days_past_due bigint, dpd_bucket string, status string, "
                                  "interest_rate double, country_code string")
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    ents = spark.createDataFrame([("p", "r", "EC", ts, None), ("p", "r", "EC", ts, None), ("p", "r", None, ts, None),
                                  ("p", "r", "pe", ts, None), ("q", "r", "PE", ts, None)],
                                 "principal string, role string, country_code string, granted_at timestamp, "
                                 "revoked_at timestamp")
    assert [r["loan_id"] for r in governance.filter_loans(loans, ents, "p").collect()] == ["L1"]
    assert governance.filter_loans(loans, ents, "nobody").count() == 0


def test_masking_by_role(spark, sf001):
    import hashlib
    full = governance.mask_columns(spark, sf001, "auditor_interno").orderBy("customer_id").first()
    other = governance.mask_columns(spark, sf001, "gerente_pais").where(
        F.col("customer_id") == hashlib.sha256(full["customer_id"].encode()).hexdigest()).first()
    assert other is not None and other["customer_name"] is None and other["credit_score"] is None
    assert other["segment"] == full["segment"]
    assert not math.isnan(full["credit_score"])


def test_country_table_and_conform(spark):
    from tesoro.functions.dates import date_spine
    from tesoro.sources.tables import SCHEMAS, conform_schema, country_table
    # Made-up country settings for the test.
    countries = country_table(spark, [("ZZ", "Zeta", ["Uno", "Dos"], (1.0, 2.0), (3.0, 4.0), 2, 10.0, 1.5, 0.04)])
    assert countries.schema == SCHEMAS["dim_paises"]
    shuffled = countries.select(*reversed(countries.columns))
    assert conform_schema(shuffled, "dim_paises").columns == countries.columns
    days = [r[0] for r in date_spine(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_city_checks_use_exact_names(spark, tables):
    write, base = tables
    # Made-up settings and records for the test: accents, case and padding must match exactly.
    write("dim_paises", [("EC", "Ecuador", ["Quito", "Cuenca"], (-5.0, 1.0), (-81.0, -75.0), 24, 210.0, 1.1, 0.038)])
    customers = [("BANK-EC-CLI-00000%d" % i, "n", "Retail", cc, "Ecuador", city, 700, "A", "Vigente",
                  dt.date(2015, 1, 1), "m") for i, (cc, city) in enumerate(
        [("EC", "Quito"), ("EC", "quito"), ("EC", "Quito "), ("EC", None), ("PE", "Lima"), (None, "Lima")])]
    write("dim_clientes", customers)
    write("dim_sucursales", [("SUC-EC-0001", "b", "Cuenca", "EC", "Ecuador", "Agencia", "Sur", -2.9, -79.0),
                             ("SUC-EC-0002", "b", "Loja", "EC", "Ecuador", "Agencia", "Sur", -4.0, -79.2)])
    got = sorted((r["table_name"], r["id"][-1], r["city"]) for r in quality.city_country_check(spark, base).collect())
    assert got == [("dim_clientes", "1", "quito"), ("dim_clientes", "2", "Quito "), ("dim_clientes", "3", None),
                   ("dim_sucursales", "2", "Loja")]
