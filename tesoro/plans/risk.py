"""Loan-portfolio risk: NPL and arrears ratios, aging, composition, maturity, vintages, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT_RISK, LOAN_TERMS
from ..functions.classify import dpd_bucket, dpd_status
from ..functions.dates import lit_date
from ..functions.money import money_sum, money_sum_if, ratio
from ..operators.dedup import resolve_customers
from ..sources.tables import read_table

NPL_DAYS = 90
ARREARS_DAYS = 30


def _loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_cartera_creditos")


def npl_measures() -> list:
    """Loans, balance, NPL (over 90 days) and arrears (over 30 days) balances and ratios."""
    dpd = F.col("days_past_due")
    return [
        F.count(F.lit(1)).alias("loans"),
        money_sum("outstanding_balance").alias("balance"),
        money_sum_if(dpd > NPL_DAYS, "outstanding_balance").alias("npl_balance"),
        money_sum_if(dpd > ARREARS_DAYS, "outstanding_balance").alias("arrears_balance"),
    ]


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "npl_ratio": ratio("npl_balance", "balance"),
        "arrears_ratio": ratio("arrears_balance", "balance"),
    })


def npl_by(loans: DataFrame, *dimensions: str) -> DataFrame:
    """Loans, balances and NPL and arrears ratios per combination of ``dimensions``; without any, of the whole book."""
    return _with_ratios(loans.groupBy(*dimensions).agg(*npl_measures()))


def npl_metrics(spark: SparkSession, base_dir: str, dimensions: tuple[str, ...] = ("country_code",)) -> DataFrame:
    """NPL and arrears ratios of the loan portfolio per country, or per other loan columns (NULL values kept)."""
    return npl_by(_loans(spark, base_dir), *dimensions)


NPL_METRICS_SQL = """
WITH g AS (
  SELECT country_code, COUNT(*) AS loans,
    CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS balance,
    CAST(COALESCE(SUM(CASE WHEN days_past_due > 90 THEN CAST(outstanding_balance AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS npl_balance,
    CAST(COALESCE(SUM(CASE WHEN days_past_due > 30 THEN CAST(outstanding_balance AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS arrears_balance
  FROM fact_cartera_creditos GROUP BY country_code)
SELECT *, CAST(npl_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS npl_ratio,
       CAST(arrears_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS arrears_ratio
FROM g
"""


def npl_metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """NPL and arrears ratios per country and product, country subtotals and the total."""
    g = (_loans(spark, base_dir).rollup("country_code", "product_type")
         .agg(*npl_measures(), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "country_product").when(F.col("_gid") == 1, "country")
             .otherwise("total"))
    return _with_ratios(g).select(level.alias("level"), "country_code", "product_type", "loans", "balance",
                                  "npl_balance", "arrears_balance", "npl_ratio", "arrears_ratio")


NPL_METRICS_ROLLUP_SQL = """
WITH g AS (
  SELECT GROUPING_ID(country_code, product_type) AS gid, country_code, product_type, COUNT(*) AS loans,
    CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS balance,
    CAST(COALESCE(SUM(CASE WHEN days_past_due > 90 THEN CAST(outstanding_balance AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS npl_balance,
    CAST(COALESCE(SUM(CASE WHEN days_past_due > 30 THEN CAST(outstanding_balance AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS arrears_balance
  FROM fact_cartera_creditos GROUP BY ROLLUP (country_code, product_type))
SELECT CASE gid WHEN 0 THEN 'country_product' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  country_code, product_type, loans, balance, npl_balance, arrears_balance,
  CAST(npl_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS npl_ratio,
  CAST(arrears_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS arrears_ratio
FROM g
"""

AGING_COLUMNS = ["al_dia", "b1_30", "b31_60", "b61_90", "mayor_90", "unclassified"]


def aging_column(dpd) -> F.Column:
    d = F.col(dpd)
    return (F.when(d == 0, "al_dia").when((d >= 1) & (d <= 30), "b1_30").when((d > 30) & (d <= 60), "b31_60")
            .when((d > 60) & (d <= 90), "b61_90").when(d > 90, "mayor_90").otherwise("unclassified"))


def risk_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding balance by borrower risk profile across arrears buckets.

    Loans are first summed per borrower and bucket, so the join to the customer
    dimension moves one row per borrower and bucket instead of one per loan.
    """
    loans = _loans(spark, base_dir).withColumn("_aging", aging_column("days_past_due"))
    per_borrower = loans.groupBy("customer_id", "_aging").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("outstanding_balance").alias("_bal"))
    risk = resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["risk_profile"])
    joined = per_borrower.join(risk, "customer_id", "left").withColumn(
        "risk_profile", F.coalesce(F.col("risk_profile"), F.lit(DEFAULT_RISK)))
    sums = [F.coalesce(F.sum(F.when(F.col("_aging") == b, F.col("_bal"))), F.lit(0)).cast("decimal(38,2)").alias(b)
            for b in AGING_COLUMNS]
    out = joined.groupBy("risk_profile").agg(F.sum("_n").alias("loans"), *sums)
    total = sum((F.col(b) for b in AGING_COLUMNS[1:]), F.col(AGING_COLUMNS[0]))
    return out.withColumn("total", total.cast("decimal(38,2)"))


RISK_AGING_SQL = """
WITH c AS (
  SELECT customer_id, arg_min_null(risk_profile, (acquisition_date, customer_name)) AS risk_profile
  FROM dim_clientes GROUP BY customer_id),
l AS (
  SELECT COALESCE(c.risk_profile, 'B') AS risk_profile, CAST(l.outstanding_balance AS DECIMAL(18,2)) AS bal,
    CASE WHEN days_past_due = 0 THEN 'al_dia' WHEN days_past_due BETWEEN 1 AND 30 THEN 'b1_30'
         WHEN days_past_due BETWEEN 31 AND 60 THEN 'b31_60' WHEN days_past_due BETWEEN 61 AND 90 THEN 'b61_90'
         WHEN days_past_due > 90 THEN 'mayor_90' ELSE 'unclassified' END AS b
  FROM fact_cartera_creditos l LEFT JOIN c USING (customer_id))
SELECT risk_profile, COUNT(*) AS loans,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'al_dia'), 0) AS DECIMAL(38,2)) AS al_dia,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'b1_30'), 0) AS DECIMAL(38,2)) AS b1_30,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'b31_60'), 0) AS DECIMAL(38,2)) AS b31_60,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'b61_90'), 0) AS DECIMAL(38,2)) AS b61_90,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'mayor_90'), 0) AS DECIMAL(38,2)) AS mayor_90,
  CAST(COALESCE(SUM(bal) FILTER (WHERE b = 'unclassified'), 0) AS DECIMAL(38,2)) AS unclassified,
  CAST(COALESCE(SUM(bal), 0) AS DECIMAL(38,2)) AS total
FROM l GROUP BY risk_profile
"""


def portfolio_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, amounts, balance-weighted rate and mean days past due per country and product."""
    loans = _loans(spark, base_dir)
    rate_ok = F.col("interest_rate").isNotNull() & ~F.isnan("interest_rate")
    bal = F.col("outstanding_balance")
    out = loans.groupBy("country_code", "product_type").agg(
        F.count(F.lit(1)).alias("loans"),
        money_sum("original_amount").alias("original"),
        money_sum("outstanding_balance").alias("balance"),
        F.sum(F.when(rate_ok, bal * F.col("interest_rate"))).alias("_rb"),
        F.sum(F.when(rate_ok, bal)).alias("_b"),
        F.avg(F.when(F.col("days_past_due") >= 0, F.col("days_past_due"))).alias("mean_dpd"),
    )
    return out.select("country_code", "product_type", "loans", "original", "balance",
                      F.try_divide(F.col("_rb"), F.when(F.col("_b") != 0, F.col("_b"))).alias("weighted_rate"),
                      "mean_dpd")


PORTFOLIO_BY_PRODUCT_SQL = """
SELECT country_code, product_type, COUNT(*) AS loans,
  CAST(COALESCE(SUM(CAST(original_amount AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS original,
  CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS balance,
  SUM(outstanding_balance * interest_rate) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate))
    / NULLIF(SUM(outstanding_balance) FILTER (WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)), 0) AS weighted_rate,
  AVG(days_past_due) FILTER (WHERE days_past_due >= 0) AS mean_dpd
FROM fact_cartera_creditos GROUP BY country_code, product_type
"""


def maturity_band(days_left) -> F.Column:
    d = F.col(days_left)
    return (F.when(d < 0, "vencido").when(d <= 365, "0-1y").when(d <= 1095, "1-3y").when(d <= 1825, "3-5y")
            .otherwise("5y+"))


def maturity_ladder(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Outstanding balance per country by remaining time to maturity."""
    loans = _loans(spark, base_dir).withColumn(
        "_days_left", F.datediff(F.col("maturity_date"), lit_date(as_of)))
    return (loans.withColumn("band", maturity_band("_days_left"))
            .groupBy("country_code", "band")
            .agg(F.count(F.lit(1)).alias("loans"), money_sum("outstanding_balance").alias("balance")))


MATURITY_LADDER_SQL = """
SELECT country_code,
  CASE WHEN d < 0 THEN 'vencido' WHEN d <= 365 THEN '0-1y' WHEN d <= 1095 THEN '1-3y'
       WHEN d <= 1825 THEN '3-5y' ELSE '5y+' END AS band,
  COUNT(*) AS loans, CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS balance
FROM (SELECT *, date_diff('day', DATE '2026-04-30', maturity_date) AS d FROM fact_cartera_creditos)
GROUP BY ALL
"""


def vintage_analysis(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Share of balance over 30 and 90 days past due per product and disbursement quarter."""
    loans = _loans(spark, base_dir).withColumn("vintage", F.trunc("disbursement_date", "quarter"))
    dpd = F.col("days_past_due")
    out = loans.groupBy("product_type", "vintage").agg(
        F.count(F.lit(1)).alias("loans"),
        money_sum("outstanding_balance").alias("balance"),
        money_sum_if(dpd > ARREARS_DAYS, "outstanding_balance").alias("_b30"),
        money_sum_if(dpd > NPL_DAYS, "outstanding_balance").alias("_b90"),
    )
    return out.select(
        "product_type", "vintage", "loans", "balance",
        ratio("_b30", "balance").alias("share_30"), ratio("_b90", "balance").alias("share_90"),
        F.floor(F.months_between(lit_date(as_of), F.col("vintage"))).cast("bigint").alias("months_on_book"))


VINTAGE_ANALYSIS_SQL = """
WITH g AS (
  SELECT product_type, CAST(date_trunc('quarter', disbursement_date) AS DATE) AS vintage, COUNT(*) AS loans,
    CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS balance,
    CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))) FILTER (WHERE days_past_due > 30), 0) AS DECIMAL(38,2)) AS b30,
    CAST(COALESCE(SUM(CAST(outstanding_balance AS DECIMAL(18,2))) FILTER (WHERE days_past_due > 90), 0) AS DECIMAL(38,2)) AS b90
  FROM fact_cartera_creditos GROUP BY ALL)
SELECT product_type, vintage, loans, balance,
  CAST(b30 AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS share_30,
  CAST(b90 AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS share_90,
  CAST(date_diff('month', vintage, DATE '2026-04-30') AS BIGINT) AS months_on_book
FROM g
"""


def top_borrowers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k borrowers with the largest outstanding balance per country and their share of it.

    The rank filter plans as a window group limit, so each map task forwards at
    most k rows per country before the shuffle.
    """
    loans = _loans(spark, base_dir).where(F.col("country_code").isNotNull())
    per = loans.groupBy("country_code", "customer_id").agg(
        F.count(F.lit(1)).alias("loans"), money_sum("outstanding_balance").alias("exposure"))
    w = Window.partitionBy("country_code").orderBy(F.col("exposure").desc(), F.col("customer_id").asc())
    top = per.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    totals = loans.groupBy("country_code").agg(money_sum("outstanding_balance").alias("_total"))
    return (top.join(totals, "country_code")
            .select("country_code", "rank", "customer_id", "loans", "exposure",
                    ratio("exposure", "_total").alias("share")))


TOP_BORROWERS_SQL = """
WITH per AS (
  SELECT country_code, customer_id, COUNT(*) AS loans,
    CAST(SUM(CAST(outstanding_balance AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS exposure
  FROM fact_cartera_creditos WHERE country_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY exposure DESC, customer_id) AS rank,
        SUM(exposure) OVER (PARTITION BY country_code) AS total FROM per)
SELECT country_code, CAST(rank AS BIGINT) AS rank, customer_id, loans, exposure,
  CAST(exposure AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share
FROM r WHERE rank <= 10
"""


def delinquency_class_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed arrears bucket and status against the stored values, per loan."""
    loans = _loans(spark, base_dir)
    out = loans.select("loan_id", "days_past_due", "dpd_bucket",
                       dpd_bucket("days_past_due").alias("expected_bucket"), "status",
                       dpd_status("days_past_due").alias("expected_status"))
    return out.withColumns({
        "bucket_ok": F.coalesce(F.col("dpd_bucket") == F.col("expected_bucket"), F.lit(False)),
        "status_ok": F.coalesce(F.col("status") == F.col("expected_status"), F.lit(False)),
    })


DELINQUENCY_CLASS_CHECK_SQL = """
WITH e AS (
  SELECT loan_id, days_past_due, dpd_bucket,
    CASE WHEN days_past_due < 0 THEN NULL WHEN days_past_due = 0 THEN 'Al_Dia' WHEN days_past_due <= 30 THEN '1-30'
         WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' WHEN days_past_due > 90 THEN 'Mayor_90' END AS expected_bucket,
    status,
    CASE WHEN days_past_due < 0 THEN NULL WHEN days_past_due <= 30 THEN 'Vigente' WHEN days_past_due <= 90 THEN 'Vencido'
         WHEN days_past_due > 90 THEN 'Castigado' END AS expected_status
  FROM fact_cartera_creditos)
SELECT *, COALESCE(dpd_bucket = expected_bucket, false) AS bucket_ok, COALESCE(status = expected_status, false) AS status_ok
FROM e
"""


def loan_schedule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term, balance and payment of each loan against the portfolio's schedule rules."""
    loans = _loans(spark, base_dir)
    terms = F.create_map(*[x for p, ts in LOAN_TERMS.items() for x in (F.lit(p), F.array(*[F.lit(t) for t in ts]))])
    days = F.datediff(F.col("maturity_date"), F.col("disbursement_date"))
    allowed = F.try_element_at(terms, F.col("product_type"))
    term = F.when((F.pmod(days, F.lit(30)) == 0) & F.coalesce(F.array_contains(allowed, (days / 30).cast("int")),
                                                            F.lit(False)), (days / 30).cast("bigint"))
    out = loans.select("loan_id", "product_type", term.alias("term_months"), "original_amount",
                       "outstanding_balance", "monthly_payment")
    per_month = F.col("original_amount") / F.col("term_months")
    return out.select(
        "loan_id", "product_type", "term_months",
        F.col("term_months").isNotNull().alias("term_ok"),
        F.coalesce((F.col("outstanding_balance") >= 0) & (F.col("outstanding_balance") <= F.col("original_amount")),
                   F.lit(False)).alias("balance_ok"),
        F.coalesce(F.col("term_months").isNotNull() & (F.col("monthly_payment") >= per_month - 0.01)
                   & (F.col("monthly_payment") <= per_month * 1.05 + 0.01), F.lit(False)).alias("payment_ok"))


LOAN_SCHEDULE_CHECK_SQL = """
WITH t AS (
  SELECT *, date_diff('day', disbursement_date, maturity_date) AS d FROM fact_cartera_creditos),
m AS (
  SELECT loan_id, product_type, original_amount, outstanding_balance, monthly_payment,
    CASE WHEN d % 30 = 0 AND list_contains(
      CASE product_type WHEN 'Consumo' THEN [12, 24, 36, 48, 60] WHEN 'Hipoteca' THEN [120, 180, 240, 300]
        WHEN 'Vehiculo' THEN [24, 36, 48, 60] WHEN 'Comercial' THEN [12, 24, 36] WHEN 'Tarjeta' THEN [12] END,
      CAST(d // 30 AS INTEGER)) THEN CAST(d // 30 AS BIGINT) END AS term_months
  FROM t)
SELECT loan_id, product_type, term_months, term_months IS NOT NULL AS term_ok,
  COALESCE(outstanding_balance >= 0 AND outstanding_balance <= original_amount, false) AS balance_ok,
  COALESCE(term_months IS NOT NULL AND monthly_payment >= original_amount / term_months - 0.01
           AND monthly_payment <= original_amount / term_months * 1.05 + 0.01, false) AS payment_ok
FROM m
"""


def borrower_concentration(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Concentration of each country's loan book: Herfindahl-Hirschman index of borrower shares and the top-k share.

    Balances are summed per borrower first (one row per borrower). The index is
    the sum of squared balances over the squared total, so one aggregate that
    combines before its shuffle gives it; the top-k sum uses the same window
    group limit as top_borrowers. Countries with a zero total get NULL index and share.
    """
    loans = _loans(spark, base_dir).where(F.col("country_code").isNotNull())
    per = loans.groupBy("country_code", "customer_id").agg(money_sum("outstanding_balance").alias("_e"))
    exposure, balance = F.col("_e").cast("double"), F.col("balance").cast("double")
    totals = per.groupBy("country_code").agg(F.count(F.lit(1)).alias("borrowers"),
                                             F.sum("_e").cast("decimal(38,2)").alias("balance"),
                                             F.sum(exposure * exposure).alias("_squares"))
    w = Window.partitionBy("country_code").orderBy(F.col("_e").desc(), F.col("customer_id").asc())
    top = (per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).groupBy("country_code")
           .agg(F.sum("_e").alias("_top")))
    return totals.join(top, "country_code").select(
        "country_code", "borrowers", "balance", F.try_divide("_squares", balance * balance).alias("hhi"),
        ratio("_top", "balance").alias("top_share"))


BORROWER_CONCENTRATION_SQL = """
WITH per AS (SELECT country_code, customer_id, SUM(CAST(outstanding_balance AS DECIMAL(18,2))) AS e
             FROM fact_cartera_creditos WHERE country_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT country_code, COUNT(*) AS borrowers, CAST(SUM(e) AS DECIMAL(38,2)) AS balance FROM per GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY e DESC, customer_id) AS rk FROM per)
SELECT t.country_code, t.borrowers, t.balance,
  (SELECT SUM(pow(CAST(p.e AS DOUBLE) / NULLIF(CAST(t.balance AS DOUBLE), 0), 2)) FROM per p WHERE p.country_code = t.country_code) AS hhi,
  CAST((SELECT SUM(e) FROM r WHERE r.country_code = t.country_code AND rk <= 10) AS DOUBLE) / NULLIF(CAST(t.balance AS DOUBLE), 0) AS top_share
FROM t
"""
