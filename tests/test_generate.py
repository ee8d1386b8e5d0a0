"""Generators: row counts, category shares within 4 standard errors, range rules, ids and repeatability."""

import math

from pyspark.sql import functions as F

from tesoro.config import (CHANNEL_WEIGHTS, CHANNELS, KYC_STATUSES, KYC_WEIGHTS, RISK_PROFILES, RISK_SCORE_RANGE,
                           RISK_WEIGHTS, SEGMENT_WEIGHTS, SEGMENTS)
from tesoro.operators.expand import dense_index, expand_entities
from tesoro.plans import generate


def _within(df, col, values, weights):
    n = df.count()
    counts = dict(df.groupBy(col).count().collect())
    for v, w in zip(values, weights):
        share = counts.get(v, 0) / n
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / n), (col, v, share, w)


def test_customers(spark, sf001):
    c = generate.gen_customers(spark, sf001, per_country=1000).cache()
    assert c.count() == 8000 and c.select("customer_id").distinct().count() == 8000
    _within(c, "segment", SEGMENTS, SEGMENT_WEIGHTS)
    _within(c, "risk_profile", RISK_PROFILES, RISK_WEIGHTS)
    _within(c, "kyc_status", KYC_STATUSES, KYC_WEIGHTS)
    for r, (lo, hi) in RISK_SCORE_RANGE.items():
        assert c.where((F.col("risk_profile") == r) & ~F.col("credit_score").between(lo, hi - 1)).count() == 0
    first = c.orderBy("customer_id").first()
    assert first["customer_id"] == "BANK-AR-CLI-000001" and first["customer_name"] == "Cliente AR 0001"
    again = generate.gen_customers(spark, sf001, per_country=1000)
    assert again.exceptAll(c).count() == 0


def test_branches_inside_their_box(spark, sf001):
    b = generate.gen_branches(spark, sf001)
    countries = spark.read.parquet(f"{sf001}/dim_paises.parquet")
    assert b.count() == countries.agg(F.sum("branches")).first()[0]
    j = b.join(countries.select("country_code", "lat_range", "lon_range"), "country_code")
    outside = j.where(~((F.col("latitude") >= F.col("lat_range.lo")) & (F.col("latitude") < F.col("lat_range.hi"))
                        & (F.col("longitude") >= F.col("lon_range.lo")) & (F.col("longitude") < F.col("lon_range.hi"))))
    assert outside.count() == 0


def test_transactions_ids_are_gap_free(spark, sf001):
    tx = generate.gen_transactions(spark, sf001).cache()
    n = tx.count()
    nums = tx.select(F.substring("transaction_id", 7, 8).cast("long").alias("k"))
    stats = nums.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first()
    assert (stats[0], stats[1], stats[2]) == (1, n, n)
    assert tx.select("customer_id").distinct().count() <= 600
    _within(tx, "channel", CHANNELS, CHANNEL_WEIGHTS)
    assert tx.where(F.col("amount") < 1).count() == 0


def test_loans_and_kpis(spark, sf001):
    countries = spark.read.parquet(f"{sf001}/dim_paises.parquet")
    expected = sum(math.floor(r[0] * 1e6 / 25000) for r in countries.select("base_portfolio_musd").collect())
    loans = generate.gen_loans(spark, sf001).cache()
    assert loans.count() == expected and loans.select("loan_id").distinct().count() == expected
    assert loans.where(F.col("outstanding_balance") > F.col("original_amount")).count() == 0
    from tesoro.plans.quality import data_quality_rules
    rule = [r for r in data_quality_rules() if r.name == "bucket_mismatch"][0]
    assert loans.where(rule.predicate()).count() == 0
    kpis = generate.gen_daily_kpis(spark, sf001)
    assert kpis.count() == 8 * 851
    assert kpis.where(F.year("kpi_date") == 2024).where(F.col("yoy_portfolio_growth").isNotNull()).count() == 0
    assert kpis.where(F.col("npl_ratio") < 0.005).count() == 0


def test_expansion_and_dense_index(spark):
    groups = spark.createDataFrame([("b", 3), ("a", 2), ("c", 0), ("d", -1)], "g string, n int")
    rows = sorted(tuple(r) for r in expand_entities(groups, "g", "n", chunk=2).collect())
    assert rows == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3), ("b", 2, 4), ("b", 3, 5)]
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("k"))
    numbered = dense_index(df, ["g"], "k", buckets=7)
    for g, idx in numbered.groupBy("g").agg(F.sort_array(F.collect_list("_idx"))).collect():
        assert idx == list(range(len(idx)))


def test_sample_exact(spark, sf001):
    s = generate.sample_exact(spark, sf001, n=500, seed=3).cache()
    assert s.count() == 500 and s.where(F.col("status") != "Aprobada").count() == 0
    assert generate.sample_exact(spark, sf001, n=500, seed=3).exceptAll(s).count() == 0
    assert generate.sample_exact(spark, sf001, n=10 ** 9).count() == spark.read.parquet(
        f"{sf001}/fact_transacciones.parquet").where("status = 'Aprobada'").count()


def test_same_rows_at_any_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, generate.gen_transactions(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, generate.gen_transactions(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_publishing_twice_changes_nothing(spark, sf001, tmp_path):
    location = str(tmp_path / "warehouse")
    first = sorted(map(tuple, generate.publish_tables(spark, sf001, "banca_test", location).collect()))
    def rows():
        return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in spark.table("banca_test.fact_cartera_creditos").collect())
    before = rows()
    second = sorted(map(tuple, generate.publish_tables(spark, sf001, "banca_test", location).collect()))
    assert first == second
    assert rows() == before
    assert dict(first)["fact_transacciones"] == spark.read.parquet(f"{sf001}/fact_transacciones.parquet").count()


def test_publish_rejects_odd_names(spark, sf001, tmp_path):
    import pytest
    with pytest.raises(ValueError):
        generate.publish_tables(spark, sf001, "bad name; drop", str(tmp_path / "w"))


def test_publish_to_a_schema_of_a_named_catalog(spark, sf001, tmp_path):
    branches = spark.read.parquet(f"{sf001}/dim_sucursales.parquet")
    out = generate.publish(spark, {"dim_sucursales": branches}, "spark_catalog.banca_named", str(tmp_path / "w"))
    assert [tuple(r) for r in out.collect()] == [("dim_sucursales", branches.count())]
    assert spark.table("banca_named.dim_sucursales").count() == branches.count()


def test_countries_may_differ_in_customers(spark, sf001):
    rows = generate.gen_customers(spark, sf001, per_country={"EC": 7, "PE": 0}).groupBy("country_code").count().collect()
    counts = {r["country_code"]: r["count"] for r in rows}
    assert counts["EC"] == 7 and "PE" not in counts and counts["CL"] == generate.CUSTOMERS_PER_COUNTRY
    kpis = generate.gen_daily_kpis(spark, sf001, customers_per_country={"EC": 1000}).where("country_code = 'EC'")
    assert 750 <= kpis.agg({"active_customers": "min"}).first()[0] <= 950


def test_whole_dataset_is_built_with_its_defects(spark, sf001):
    countries = spark.read.parquet(f"{sf001}/dim_paises.parquet")
    tables, ledger = generate.build_dataset(spark, countries)
    assert tables["dim_clientes"].count() == 8 * generate.CUSTOMERS_PER_COUNTRY
    assert tables["dim_sucursales"].count() == countries.agg({"branches": "sum"}).first()[0]
    assert tables["fact_kpis_diarios"].count() == 8 * 851
    assert 150_000 < tables["fact_transacciones"].count() < 300_000
    assert tables["fact_cartera_creditos"].count() > 0
    assert ledger.count() == 401
