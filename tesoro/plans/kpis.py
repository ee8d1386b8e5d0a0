"""Daily country KPIs: ranking, anomalies, calendar gaps, NPL forecast, monthly trend and reconciliation.

The KPI series is one row per country and day, so windows here are per country
and bounded by the calendar, not by data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AS_OF, KPI_END, KPI_START
from ..functions.dates import day_number, lit_date, month_start
from ..functions.money import money_sum
from ..operators.broadcast import bounded_broadcast
from ..sources.tables import read_table


def _kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_kpis_diarios")


def _country_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, base_dir, "dim_paises").select("country_code").distinct())


def kpi_country_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the configured countries by NPL ratio on each KPI day; NULL or NaN ratios rank last."""
    k = _kpis(spark, base_dir).join(_country_codes(spark, base_dir), "country_code", "left_semi").distinct()
    per = k.groupBy("kpi_date", "country_code").agg(F.max("npl_ratio").alias("npl_ratio"))
    key = F.when(~F.isnan("npl_ratio"), F.col("npl_ratio"))
    day = Window.partitionBy("kpi_date")
    ranked = per.withColumns({
        "rank": F.rank().over(day.orderBy(key.desc_nulls_last())).cast("bigint"),
        "countries": F.count(F.lit(1)).over(day),
    })
    return ranked.select("kpi_date", "country_code", "npl_ratio", "rank", "countries")


KPI_COUNTRY_RANKING_SQL = """
WITH k AS (SELECT DISTINCT * FROM fact_kpis_diarios WHERE country_code IN (SELECT country_code FROM dim_paises)),
p AS (SELECT kpi_date, country_code, MAX(npl_ratio) AS npl_ratio FROM k GROUP BY 1, 2)
SELECT kpi_date, country_code, npl_ratio,
  CAST(rank() OVER (PARTITION BY kpi_date ORDER BY CASE WHEN isnan(npl_ratio) THEN NULL ELSE npl_ratio END DESC NULLS LAST) AS BIGINT) AS rank,
  COUNT(*) OVER (PARTITION BY kpi_date) AS countries
FROM p
"""


def kpi_anomalies(spark: SparkSession, base_dir: str, days: int = 30, min_prior: int = 10,
                  threshold: float = 3.0) -> DataFrame:
    """Country-days whose NPL ratio is more than ``threshold`` sample sd from the prior ``days`` days."""
    k = _kpis(spark, base_dir).where(F.col("country_code").isNotNull() & F.col("npl_ratio").isNotNull()).distinct()
    k = k.withColumn("_d", day_number("kpi_date"))
    prior = Window.partitionBy("country_code").orderBy("_d").rangeBetween(-days, -1)
    s = k.select("kpi_date", "country_code", "npl_ratio",
                 F.count("npl_ratio").over(prior).alias("prior_rows"),
                 F.avg("npl_ratio").over(prior).alias("mean_30"),
                 F.stddev_samp("npl_ratio").over(prior).alias("sd_30"))
    flagged = s.where((F.col("prior_rows") >= min_prior) & (F.col("sd_30") > 0)
                      & (F.abs(F.col("npl_ratio") - F.col("mean_30")) > threshold * F.col("sd_30")))
    return flagged.withColumn("z", (F.col("npl_ratio") - F.col("mean_30")) / F.col("sd_30"))


KPI_ANOMALIES_SQL = """
WITH k AS (SELECT DISTINCT * FROM fact_kpis_diarios WHERE country_code IS NOT NULL AND npl_ratio IS NOT NULL),
s AS (SELECT kpi_date, country_code, npl_ratio,
        COUNT(npl_ratio) OVER w AS prior_rows, AVG(npl_ratio) OVER w AS mean_30, STDDEV_SAMP(npl_ratio) OVER w AS sd_30
      FROM k WINDOW w AS (PARTITION BY country_code ORDER BY kpi_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, (npl_ratio - mean_30) / sd_30 AS z FROM s
WHERE prior_rows >= 10 AND sd_30 > 0 AND abs(npl_ratio - mean_30) > 3 * sd_30
"""


def kpi_calendar_gaps(spark: SparkSession, base_dir: str, start: dt.date = KPI_START,
                      end: dt.date = KPI_END) -> DataFrame:
    """Missing and repeated country-days of the KPI series against the full calendar."""
    calendar = read_table(spark, base_dir, "dim_paises").select(
        "country_code", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("kpi_date"))
    counts = (_kpis(spark, base_dir).where(F.col("kpi_date").between(lit_date(start), lit_date(end)))
              .groupBy("kpi_date", "country_code").agg(F.count(F.lit(1)).alias("_n")))
    rows = calendar.join(counts, ["kpi_date", "country_code"], "left").withColumn(
        "rows", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    gaps = rows.where((F.col("rows") == 0) | (F.col("rows") >= 2))
    return gaps.select("kpi_date", "country_code", "rows",
                       F.when(F.col("rows") == 0, "missing").otherwise("repeated").alias("issue"))


KPI_CALENDAR_GAPS_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS kpi_date, country_code
             FROM dim_paises, generate_series(DATE '2024-01-01', DATE '2026-04-30', INTERVAL 1 DAY) g(d)),
n AS (SELECT kpi_date, country_code, COUNT(*) AS c FROM fact_kpis_diarios GROUP BY 1, 2)
SELECT cal.kpi_date, cal.country_code, CAST(COALESCE(c, 0) AS BIGINT) AS rows,
  CASE WHEN COALESCE(c, 0) = 0 THEN 'missing' ELSE 'repeated' END AS issue
FROM cal LEFT JOIN n USING (kpi_date, country_code)
WHERE COALESCE(c, 0) = 0 OR c >= 2
"""


def npl_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, fit_days: int = 90,
                 horizon: int = 30) -> DataFrame:
    """Per country, a least-squares line of NPL ratio over the last ``fit_days`` days, projected ahead."""
    as_of_c = lit_date(as_of)
    fit = (_kpis(spark, base_dir).join(_country_codes(spark, base_dir), "country_code", "left_semi")
           .where(F.col("kpi_date").between(F.date_sub(as_of_c, fit_days - 1), as_of_c)
                  & F.col("npl_ratio").isNotNull() & (F.col("npl_ratio") <= 1)).distinct()
           .withColumn("_t", F.datediff("kpi_date", as_of_c).cast("double")))
    lines = fit.groupBy("country_code").agg(
        F.regr_slope("npl_ratio", "_t").alias("_slope"), F.regr_intercept("npl_ratio", "_t").alias("_icpt"),
        F.regr_count("npl_ratio", "_t").alias("_n"))
    countries = read_table(spark, base_dir, "dim_paises").select("country_code").join(lines, "country_code", "left")
    dates = F.sequence(F.date_add(as_of_c, 1), F.date_add(as_of_c, horizon))
    out = countries.select("country_code", "_slope", "_icpt", "_n", F.explode(dates).alias("forecast_date"))
    value = F.when(F.col("_n") >= 2, F.col("_icpt") + F.col("_slope") * F.datediff("forecast_date", as_of_c))
    return out.select("country_code", "forecast_date", value.alias("forecast"))


NPL_FORECAST_SQL = """
WITH fit AS (
  SELECT DISTINCT * FROM fact_kpis_diarios
  WHERE country_code IN (SELECT country_code FROM dim_paises)
    AND kpi_date BETWEEN DATE '2026-01-31' AND DATE '2026-04-30' AND npl_ratio IS NOT NULL AND npl_ratio <= 1),
l AS (SELECT country_code, regr_slope(npl_ratio, t) AS slope, regr_intercept(npl_ratio, t) AS icpt, regr_count(npl_ratio, t) AS n
      FROM (SELECT *, CAST(date_diff('day', DATE '2026-04-30', kpi_date) AS DOUBLE) AS t FROM fit) GROUP BY 1)
SELECT p.country_code, CAST(d AS DATE) AS forecast_date,
  CASE WHEN n >= 2 THEN icpt + slope * date_diff('day', DATE '2026-04-30', CAST(d AS DATE)) END AS forecast
FROM dim_paises p LEFT JOIN l USING (country_code),
  generate_series(DATE '2026-05-01', DATE '2026-05-30', INTERVAL 1 DAY) g(d)
"""


def risk_trend(spark: SparkSession, base_dir: str, npl_days: int = 30) -> DataFrame:
    """Month-end portfolio, trailing mean NPL ratio and growth on the same month a year before."""
    k = _kpis(spark, base_dir).where(F.col("country_code").isNotNull()).distinct()
    daily = k.groupBy("country_code", "kpi_date").agg(
        F.max("total_portfolio").alias("_p"), F.sum("npl_ratio").alias("_s"), F.count("npl_ratio").alias("_c"))
    trailing = Window.partitionBy("country_code").orderBy(day_number("kpi_date")).rangeBetween(-(npl_days - 1), 0)
    daily = daily.withColumns({"_s30": F.sum("_s").over(trailing), "_c30": F.sum("_c").over(trailing),
                               "month": month_start("kpi_date")})
    monthly = daily.groupBy("country_code", "month").agg(
        F.max(F.struct("kpi_date", "_p", "_s30", "_c30")).alias("_m"))
    monthly = monthly.select("country_code", "month", F.col("_m.kpi_date").alias("month_end"),
                             F.col("_m._p").alias("portfolio"), (F.col("_m._s30") / F.col("_m._c30")).alias("npl_30d"))
    prior = monthly.select(F.col("country_code").alias("_pc"), F.add_months("month", 12).alias("_pm"),
                           F.col("portfolio").alias("prior_portfolio"))
    out = monthly.join(prior, (monthly["country_code"] == prior["_pc"]) & (monthly["month"] == prior["_pm"]), "left")
    growth = F.try_divide(F.col("portfolio"), F.when(F.col("prior_portfolio") != 0, F.col("prior_portfolio"))) - 1
    return out.select("country_code", "month", "month_end", "portfolio", "npl_30d", "prior_portfolio",
                      growth.alias("growth"))


RISK_TREND_SQL = """
WITH k AS (SELECT DISTINCT * FROM fact_kpis_diarios WHERE country_code IS NOT NULL),
me AS (SELECT country_code, CAST(date_trunc('month', kpi_date) AS DATE) AS month, MAX(kpi_date) AS month_end FROM k GROUP BY 1, 2),
m AS (SELECT me.country_code, me.month, me.month_end,
        (SELECT MAX(total_portfolio) FROM k WHERE k.country_code = me.country_code AND k.kpi_date = me.month_end) AS portfolio,
        (SELECT AVG(npl_ratio) FROM k WHERE k.country_code = me.country_code
           AND k.kpi_date BETWEEN me.month_end - INTERVAL 29 DAY AND me.month_end) AS npl_30d
      FROM me)
SELECT m.country_code, m.month, m.month_end, m.portfolio, m.npl_30d, p.portfolio AS prior_portfolio,
  m.portfolio / NULLIF(p.portfolio, 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.country_code = m.country_code AND p.month = m.month - INTERVAL 12 MONTH
"""


def reconcile_kpi_portfolio(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                            tolerance: float = 0.01) -> DataFrame:
    """Reported KPI portfolio on the snapshot date against the sum of each country's loan balances."""
    kpi = (_kpis(spark, base_dir).where(F.col("kpi_date") == lit_date(as_of)).groupBy("country_code")
           .agg(F.count_distinct("total_portfolio").alias("_nd"), F.max("total_portfolio").alias("_v")))
    loans = read_table(spark, base_dir, "fact_cartera_creditos").groupBy("country_code").agg(
        money_sum("outstanding_balance").cast("double").alias("_lb"))
    out = (read_table(spark, base_dir, "dim_paises").select("country_code")
           .join(kpi, "country_code", "left").join(loans, "country_code", "left"))
    kp = F.when(F.col("_nd") == 1, F.col("_v"))
    out = out.select("country_code", kp.alias("kpi_portfolio"), F.coalesce("_lb", F.lit(0.0)).alias("loan_balance"))
    out = out.withColumn("difference", F.col("kpi_portfolio") - F.col("loan_balance"))
    label = (F.when(F.col("kpi_portfolio").isNull(), "missing_kpi")
             .when(F.abs(F.col("difference")) <= tolerance * F.col("kpi_portfolio"), "matched").otherwise("different"))
    return out.withColumn("label", label)


RECONCILE_KPI_PORTFOLIO_SQL = """
WITH k AS (SELECT country_code, COUNT(DISTINCT total_portfolio) AS nd, MAX(total_portfolio) AS v
           FROM fact_kpis_diarios WHERE kpi_date = DATE '2026-04-30' GROUP BY 1),
l AS (SELECT country_code, CAST(SUM(CAST(outstanding_balance AS DECIMAL(18,2))) AS DOUBLE) AS lb FROM fact_cartera_creditos GROUP BY 1),
o AS (SELECT p.country_code, CASE WHEN nd = 1 THEN v END AS kpi_portfolio, COALESCE(lb, 0.0) AS loan_balance
      FROM dim_paises p LEFT JOIN k USING (country_code) LEFT JOIN l USING (country_code))
SELECT *, kpi_portfolio - loan_balance AS difference,
  CASE WHEN kpi_portfolio IS NULL THEN 'missing_kpi'
       WHEN abs(kpi_portfolio - loan_balance) <= 0.01 * kpi_portfolio THEN 'matched' ELSE 'different' END AS label
FROM o
"""


def provision_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly provision expense against the month-end non-performing balance, per configured country.

    KPI rows count once per exact repeat; rows with an impossible NPL ratio
    (NULL, NaN or above 1) or no portfolio are left out. The month-end balance
    is portfolio x NPL ratio on the month's last reported day (the larger
    portfolio if that day has several rows); coverage is provisions over it.
    """
    k = (_kpis(spark, base_dir).join(_country_codes(spark, base_dir), "country_code", "left_semi").distinct()
         .where(F.col("npl_ratio").isNotNull() & ~F.isnan("npl_ratio") & (F.col("npl_ratio") <= 1)
                & (F.col("total_portfolio") > 0))
         .withColumn("month", month_start("kpi_date")))
    monthly = k.groupBy("country_code", "month").agg(
        F.count_distinct("kpi_date").alias("days"), F.sum("provision_expense").alias("provisions"),
        F.max(F.struct("kpi_date", "total_portfolio", "npl_ratio")).alias("_last"))
    npl_balance = F.col("_last.total_portfolio") * F.col("_last.npl_ratio")
    return monthly.select("country_code", "month", "days", "provisions", npl_balance.alias("npl_balance"),
                          F.try_divide(F.col("provisions"), npl_balance).alias("coverage"))


PROVISION_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT * FROM fact_kpis_diarios
           WHERE country_code IN (SELECT country_code FROM dim_paises) AND npl_ratio IS NOT NULL
             AND NOT isnan(npl_ratio) AND npl_ratio <= 1 AND total_portfolio > 0),
m AS (SELECT country_code, CAST(date_trunc('month', kpi_date) AS DATE) AS month, COUNT(DISTINCT kpi_date) AS days,
        SUM(provision_expense) AS provisions,
        arg_max_null(total_portfolio * npl_ratio, (kpi_date, total_portfolio, npl_ratio)) AS npl_balance
      FROM k GROUP BY 1, 2)
SELECT country_code, month, days, provisions, npl_balance, provisions / npl_balance AS coverage FROM m
"""
