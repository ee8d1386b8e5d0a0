"""The loan book across grains and over time: metric view, repayment calendar, roll rates, roll-forward, expected loss."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT_RISK, SEGMENTS
from ..functions.classify import BUCKETS, dpd_bucket, restore_case
from ..functions.dates import lit_date
from ..functions.money import TOTAL, money, money_sum, money_sum_if, ratio
from ..operators.broadcast import bounded_broadcast
from ..operators.dedup import resolve_customers
from ..sources.tables import SCHEMAS, read_table
from .risk import npl_measures

METRIC_DIMENSIONS = ("country_code", "product_type", "segment", "risk_profile")
PAYMENT_DAYS = 30
UNCLASSIFIED = "unclassified"
EXITED = "exited"


def npl_cube(loans: DataFrame, customers: DataFrame, dimensions: Sequence[str] = METRIC_DIMENSIONS) -> DataFrame:
    """NPL and arrears figures for every subset of ``dimensions``, which are columns of the loans or of their borrowers.

    The loans are read once and summed per borrower, so the join moves one row per borrower and combination of loan
    columns. All grains are then added up from the sums of the finest one.
    """
    own = [d for d in dimensions if d in SCHEMAS["fact_cartera_creditos"].names]
    borrowed = [d for d in dimensions if d not in own]
    sums = ["loans", "balance", "npl_balance", "arrears_balance"]
    figures = loans.groupBy("customer_id", *own).agg(*npl_measures())
    if borrowed:
        figures = figures.join(resolve_customers(customers, borrowed), "customer_id", "left")
    if "segment" in borrowed:
        figures = figures.withColumn("segment", restore_case("segment", SEGMENTS))
    if "risk_profile" in borrowed:
        figures = figures.withColumn("risk_profile", F.coalesce("risk_profile", F.lit(DEFAULT_RISK)))
    finest = figures.groupBy(*dimensions).agg(*(F.sum(s).alias(s) for s in sums))
    grains = finest.cube(*dimensions).agg(
        *(F.sum(s).alias(s) for s in sums),
        F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions)).alias("grain"))
    return grains.where("loans > 0").select(
        "grain", *dimensions, "loans", *(F.col(s).cast(TOTAL).alias(s) for s in sums[1:]),
        ratio("npl_balance", "balance").alias("npl_ratio"), ratio("arrears_balance", "balance").alias("arrears_ratio"))


def npl_metric_view(spark: SparkSession, base_dir: str, dimensions: Sequence[str] = METRIC_DIMENSIONS) -> DataFrame:
    """One definition of the NPL and arrears ratios at every grain of country, product, borrower segment and risk."""
    return npl_cube(read_table(spark, base_dir, "fact_cartera_creditos"), read_table(spark, base_dir, "dim_clientes"), dimensions)


NPL_METRIC_VIEW_SQL = """
WITH c AS (
  SELECT customer_id, arg_min_null(segment, (acquisition_date, customer_name)) AS segment,
    arg_min_null(risk_profile, (acquisition_date, customer_name)) AS risk_profile
  FROM dim_clientes GROUP BY customer_id),
l AS (
  SELECT l.country_code, l.product_type, CAST(l.outstanding_balance AS DECIMAL(18,2)) AS bal, days_past_due AS dpd,
    CASE LOWER(c.segment) WHEN 'retail' THEN 'Retail' WHEN 'pyme' THEN 'PYME' WHEN 'corporativo' THEN 'Corporativo'
         WHEN 'premium' THEN 'Premium' ELSE c.segment END AS segment,
    COALESCE(c.risk_profile, 'B') AS risk_profile
  FROM fact_cartera_creditos l LEFT JOIN c USING (customer_id)),
g AS (
  SELECT concat_ws(',', CASE WHEN GROUPING(country_code) = 0 THEN 'country_code' END,
                        CASE WHEN GROUPING(product_type) = 0 THEN 'product_type' END,
                        CASE WHEN GROUPING(segment) = 0 THEN 'segment' END,
                        CASE WHEN GROUPING(risk_profile) = 0 THEN 'risk_profile' END) AS grain,
    country_code, product_type, segment, risk_profile, COUNT(*) AS loans,
    CAST(COALESCE(SUM(bal), 0) AS DECIMAL(38,2)) AS balance,
    CAST(COALESCE(SUM(CASE WHEN dpd > 90 THEN bal END), 0) AS DECIMAL(38,2)) AS npl_balance,
    CAST(COALESCE(SUM(CASE WHEN dpd > 30 THEN bal END), 0) AS DECIMAL(38,2)) AS arrears_balance
  FROM l GROUP BY CUBE (country_code, product_type, segment, risk_profile) HAVING COUNT(*) > 0)
SELECT *, CAST(npl_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS npl_ratio,
  CAST(arrears_balance AS DOUBLE) / NULLIF(CAST(balance AS DOUBLE), 0) AS arrears_ratio
FROM g
"""


def repayment_classes(loans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans with the same remaining schedule, summed: one row per country and schedule.

    A loan still pays ``equal`` times its monthly payment, every 30 days from ``first_due`` on, and what is then left
    in payment number ``last``; 0 if nothing is left. A loan without a payment date ahead is overdue: ``first_due`` is NULL.
    The number of classes depends on the length of the schedules, not on the number of loans.
    """
    cents = lambda c: (money(c) * 100).cast("long")
    age = F.datediff(lit_date(as_of), "disbursement_date")
    dates = F.floor(F.datediff("maturity_date", "disbursement_date") / PAYMENT_DAYS)
    loans = loans.where((F.col("outstanding_balance") > 0) & ~F.isnan("outstanding_balance")).select(
        "country_code", "disbursement_date", cents("outstanding_balance").alias("open"),
        F.greatest(F.coalesce(cents(F.nanvl("monthly_payment", F.lit(0.0))), F.lit(0)), F.lit(0)).alias("payment"),
        F.greatest(F.floor(age / PAYMENT_DAYS) + 1, F.lit(1)).alias("next"), dates.alias("dates"))
    ahead = F.greatest(F.col("dates") - F.col("next") + 1, F.lit(0))
    loans = loans.withColumn("ahead", ahead).withColumn(
        "equal", F.when(F.col("payment") > 0, F.least(F.expr("open div nullif(payment, 0)"), F.greatest(F.col("ahead") - 1, F.lit(0))))
        .otherwise(0))
    rest = F.col("open") - F.col("equal") * F.col("payment")
    last = F.when(rest == 0, 0).when((F.col("payment") == 0) & (F.col("ahead") > 0), F.col("ahead")).otherwise(F.col("equal") + 1)
    due = F.when(F.col("ahead") > 0, F.date_add("disbursement_date", (F.col("next") * PAYMENT_DAYS).cast("int")))
    total = lambda c: (F.sum(c.cast("decimal(20,0)")) / 100).cast(TOTAL)
    return (loans.where("open > 0").groupBy("country_code", due.alias("first_due"), "equal", last.alias("last"))
            .agg(F.count(F.lit(1)).alias("loans"), total(F.col("payment")).alias("payment"), total(rest).alias("rest")))


def repayments_by_month(classes: DataFrame) -> DataFrame:
    """Loans with an amount due and the amount, per country and month; only the schedule classes are laid out in time."""
    number = F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("equal", "last"))).alias("number")
    dated = classes.select("*", number)
    day = F.date_add("first_due", ((F.col("number") - 1) * PAYMENT_DAYS).cast("int"))
    amount = (F.when(F.col("number") <= F.col("equal"), F.col("payment")).otherwise(0)
              + F.when(F.col("number") == F.col("last"), F.col("rest")).otherwise(0))
    dated = dated.select("country_code", "first_due", "equal", "last", "loans", F.trunc(day, "month").alias("month"),
                         amount.cast(TOTAL).alias("amount")).where("amount > 0")
    once = dated.groupBy("country_code", "first_due", "equal", "last", "loans", "month").agg(F.sum("amount").alias("amount"))
    return once.groupBy("country_code", "month").agg(F.sum("loans").alias("loans"), F.sum("amount").cast(TOTAL).alias("amount_due"))


def repayment_calendar(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected loan repayments per country and month; overdue loans stand under month NULL."""
    return repayments_by_month(repayment_classes(read_table(spark, base_dir, "fact_cartera_creditos"), as_of))


REPAYMENT_CALENDAR_SQL = """
WITH l AS (
  SELECT loan_id, country_code, disbursement_date AS d, CAST(outstanding_balance AS DECIMAL(18,2)) AS b,
    GREATEST(CAST(monthly_payment AS DECIMAL(18,2)), 0) AS p,
    list_filter(list_transform(range(1, 600), lambda k: CAST(disbursement_date + CAST(30 * k AS INTEGER) AS DATE)),
                lambda x: x <= maturity_date AND x > DATE '2026-04-30') AS dates
  FROM fact_cartera_creditos WHERE outstanding_balance > 0 AND NOT isnan(outstanding_balance)),
due AS (
  SELECT loan_id, country_code, CAST(NULL AS DATE) AS day, b AS amount FROM l WHERE len(dates) = 0
  UNION ALL
  SELECT loan_id, country_code, dates[i] AS day,
    CASE WHEN i = len(dates) THEN GREATEST(b - (i - 1) * p, 0) ELSE LEAST(p, GREATEST(b - (i - 1) * p, 0)) END AS amount
  FROM (SELECT *, unnest(range(1, len(dates) + 1)) AS i FROM l WHERE len(dates) > 0))
SELECT country_code, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(DISTINCT loan_id) AS loans,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_due
FROM due WHERE amount > 0 GROUP BY 1, 2
"""


def _bucket(days: str) -> Column:
    return F.coalesce(dpd_bucket(days), F.lit(UNCLASSIFIED))


def roll_rates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Loans, balance and their shares per product, earlier bucket and later bucket; 'exited' for loans that are gone."""
    now = later.select("loan_id", _bucket("days_past_due").alias("to_bucket"))
    before = earlier.select("loan_id", "product_type", _bucket("days_past_due").alias("from_bucket"), "outstanding_balance")
    moves = before.join(now, "loan_id", "left").groupBy(
        "product_type", "from_bucket", F.coalesce("to_bucket", F.lit(EXITED)).alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("loans"), money_sum("outstanding_balance").alias("balance"))
    start = Window.partitionBy("product_type", "from_bucket")
    return moves.select("*", ratio("loans", F.sum("loans").over(start)).alias("loan_rate"),
                        ratio("balance", F.sum("balance").over(start)).alias("balance_rate"))


def loan_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How loans moved between arrears buckets from the earlier snapshot to the later one, per product."""
    return roll_rates(read_table(spark, base_dir, "fact_cartera_anterior"), read_table(spark, base_dir, "fact_cartera_creditos"))


_BUCKET_SQL = """CASE WHEN {0} < 0 THEN 'unclassified' WHEN {0} = 0 THEN 'Al_Dia' WHEN {0} <= 30 THEN '1-30'
    WHEN {0} <= 60 THEN '31-60' WHEN {0} <= 90 THEN '61-90' ELSE 'Mayor_90' END"""

LOAN_ROLL_RATES_SQL = f"""
WITH m AS (
  SELECT a.product_type, {_BUCKET_SQL.format('a.days_past_due')} AS from_bucket,
    CASE WHEN b.loan_id IS NULL THEN 'exited' ELSE {_BUCKET_SQL.format('b.days_past_due')} END AS to_bucket,
    COUNT(*) AS loans, CAST(SUM(CAST(a.outstanding_balance AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS balance
  FROM fact_cartera_anterior a LEFT JOIN fact_cartera_creditos b ON a.loan_id = b.loan_id GROUP BY 1, 2, 3)
SELECT *, loans / SUM(loans) OVER w AS loan_rate,
  CAST(balance AS DOUBLE) / NULLIF(CAST(SUM(balance) OVER w AS DOUBLE), 0) AS balance_rate
FROM m WINDOW w AS (PARTITION BY product_type, from_bucket)
"""


def rollforward(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """The flows that lead from the opening to the closing balance, per country and product."""
    keys = ["country_code", "product_type"]
    side = lambda df, name: df.select("loan_id", F.struct(*keys, money("outstanding_balance").alias("balance")).alias(name))
    loans = side(opening, "before").join(side(closing, "after"), "loan_id", "full")
    new, gone = F.col("before").isNull(), F.col("after").isNull()
    change = F.col("after.balance") - F.col("before.balance")
    place = [F.when(gone, F.col(f"before.{k}")).otherwise(F.col(f"after.{k}")).alias(k) for k in keys]
    return loans.groupBy(*place).agg(
        money_sum("before.balance").alias("opening_balance"), money_sum_if(new, "after.balance").alias("new_balance"),
        money_sum_if(change > 0, change).alias("increases"), money_sum_if(change < 0, -change).alias("decreases"),
        money_sum_if(gone, "before.balance").alias("exited_balance"), money_sum("after.balance").alias("closing_balance"),
        F.count_if(new).alias("new_loans"), F.count_if(gone).alias("exited_loans"))


def portfolio_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explain the change in loan balance between the two snapshots: new loans, increases, repayments and exits."""
    return rollforward(read_table(spark, base_dir, "fact_cartera_anterior"), read_table(spark, base_dir, "fact_cartera_creditos"))


PORTFOLIO_ROLLFORWARD_SQL = """
WITH o AS (SELECT loan_id, country_code, product_type, CAST(outstanding_balance AS DECIMAL(18,2)) AS bal FROM fact_cartera_anterior),
c AS (SELECT loan_id, country_code, product_type, CAST(outstanding_balance AS DECIMAL(18,2)) AS bal FROM fact_cartera_creditos),
flows AS (
  SELECT c.country_code, c.product_type, 0 AS opening, c.bal AS added, 0 AS up, 0 AS down, 0 AS gone, c.bal AS closing, 1 AS n, 0 AS x
  FROM c WHERE loan_id NOT IN (SELECT loan_id FROM o)
  UNION ALL
  SELECT o.country_code, o.product_type, o.bal, 0, 0, 0, o.bal, 0, 0, 1 FROM o WHERE loan_id NOT IN (SELECT loan_id FROM c)
  UNION ALL
  SELECT c.country_code, c.product_type, o.bal, 0, GREATEST(c.bal - o.bal, 0), GREATEST(o.bal - c.bal, 0), 0, c.bal, 0, 0
  FROM c JOIN o USING (loan_id))
SELECT country_code, product_type, CAST(SUM(opening) AS DECIMAL(38,2)) AS opening_balance,
  CAST(SUM(added) AS DECIMAL(38,2)) AS new_balance, CAST(SUM(up) AS DECIMAL(38,2)) AS increases,
  CAST(SUM(down) AS DECIMAL(38,2)) AS decreases, CAST(SUM(gone) AS DECIMAL(38,2)) AS exited_balance,
  CAST(SUM(closing) AS DECIMAL(38,2)) AS closing_balance, CAST(SUM(n) AS BIGINT) AS new_loans, CAST(SUM(x) AS BIGINT) AS exited_loans
FROM flows GROUP BY 1, 2
"""


def default_probabilities(earlier: DataFrame, later: DataFrame, months: int) -> DataFrame:
    """(product_type, bucket, default_probability) within ``months`` months, by the moves between two monthly snapshots.

    A loan in the last bucket has defaulted and one that has left the book never will. A bucket that held no loan keeps
    its loans.
    """
    start, default = BUCKETS[:-1], BUCKETS[-1]
    bucket = lambda: dpd_bucket(F.greatest("days_past_due", F.lit(0)))
    now = later.select("loan_id", bucket().alias("to"))
    moves = earlier.select("loan_id", "product_type", bucket().alias("from")).join(now, "loan_id", "left")
    rates = moves.groupBy("product_type", "from").agg(F.array(*(F.count_if(F.col("to") == b) / F.count(F.lit(1)) for b in BUCKETS)).alias("row"))
    seen = rates.groupBy("product_type").agg(F.map_from_entries(F.collect_list(F.struct("from", "row"))).alias("rates"))
    stays = lambda b: F.array(*(F.lit(float(b == other)) for other in BUCKETS))
    table = seen.select("product_type", F.array(*(F.coalesce(F.try_element_at("rates", F.lit(b)), stays(b)) for b in start)).alias("rates"))

    def month(chance: Column, _: Column) -> Column:
        after = lambda row: F.aggregate(F.zip_with(row, chance, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.concat(F.transform("rates", after), F.array(F.lit(1.0)))

    chance = F.aggregate(F.array_repeat(F.lit(0), months), stays(default), month)
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, BUCKETS)).alias("bucket"), chance.alias("default_probability"))).alias("b")
    return table.select("product_type", each).select("product_type", F.col("b.bucket").alias("bucket"), "b.default_probability")


def loan_expected_loss(spark: SparkSession, base_dir: str, months: int = 12, loss_rate: float = 0.45) -> DataFrame:
    """Probability of default and expected loss of every current loan over the next months, for provisioning."""
    later = read_table(spark, base_dir, "fact_cartera_creditos")
    chances = default_probabilities(read_table(spark, base_dir, "fact_cartera_anterior"), later, months)
    loans = later.withColumn("bucket", dpd_bucket(F.greatest("days_past_due", F.lit(0))))
    loans = loans.join(bounded_broadcast(chances), ["product_type", "bucket"], "left")
    chance = F.coalesce("default_probability", (F.col("bucket") == BUCKETS[-1]).cast("double"))
    open_balance = F.greatest(F.nanvl("outstanding_balance", F.lit(0.0)), F.lit(0.0))
    return loans.select("loan_id", "country_code", "product_type", "bucket", chance.alias("default_probability"),
                        (chance * loss_rate * open_balance).alias("expected_loss"))


_LATE_SQL = _BUCKET_SQL.format("GREATEST({0}.days_past_due, 0)")

LOAN_EXPECTED_LOSS_SQL = f"""
WITH RECURSIVE moves AS (
  SELECT a.product_type, {_LATE_SQL.format('a')} AS f, CASE WHEN b.loan_id IS NOT NULL THEN {_LATE_SQL.format('b')} END AS t
  FROM fact_cartera_anterior a LEFT JOIN fact_cartera_creditos b ON a.loan_id = b.loan_id),
grid AS (SELECT * FROM (SELECT DISTINCT product_type FROM fact_cartera_creditos), (VALUES ('Al_Dia'), ('1-30'), ('31-60'), ('61-90'), ('Mayor_90')) v(b)),
rates AS (
  SELECT product_type, f, t, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY product_type, f) AS rate FROM moves GROUP BY 1, 2, 3
  UNION ALL
  SELECT product_type, b, b, 1 FROM grid WHERE (product_type, b) NOT IN (SELECT (product_type, f) FROM moves)),
p AS (
  SELECT product_type, b, CAST(b = 'Mayor_90' AS DOUBLE) AS q, 0 AS m FROM grid
  UNION ALL
  SELECT r.product_type, r.f, CASE WHEN r.f = 'Mayor_90' THEN 1 ELSE SUM(r.rate * p.q) END, p.m + 1
  FROM p JOIN (SELECT * FROM rates UNION ALL SELECT product_type, 'Mayor_90', 'Mayor_90', 0 FROM grid WHERE b = 'Mayor_90') r
    ON r.product_type = p.product_type AND r.t = p.b
  WHERE p.m < 12 GROUP BY r.product_type, r.f, p.m),
l AS (SELECT *, {_LATE_SQL.format('c')} AS bucket FROM fact_cartera_creditos c)
SELECT loan_id, country_code, l.product_type, bucket, COALESCE(q, 0) AS default_probability,
  COALESCE(q, 0) * 0.45 * CASE WHEN isnan(outstanding_balance) OR outstanding_balance < 0 THEN 0 ELSE outstanding_balance END AS expected_loss
FROM l LEFT JOIN p ON p.product_type = l.product_type AND p.b = l.bucket AND p.m = 12
"""
