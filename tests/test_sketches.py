"""Approximate quantiles and distinct counts stay within their stated error of the exact answers."""

import math

from tesoro.plans import activity

from .compare import duckdb_rows

EXACT_AMOUNTS_SQL = """
WITH c AS (SELECT customer_id, arg_min_null(segment, (acquisition_date, customer_name)) AS segment,
             arg_min_null(country_code, (acquisition_date, customer_name)) AS country_code
           FROM dim_clientes GROUP BY 1)
SELECT segment, country_code, list_sort(list(amount)) AS amounts
FROM (SELECT DISTINCT ON (transaction_id) * FROM fact_transacciones WHERE status = 'Aprobada') t
LEFT JOIN c USING (customer_id) GROUP BY 1, 2
"""

EXACT_DISTINCT_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, channel, COUNT(DISTINCT customer_id) AS customers,
  COUNT(*) AS transactions
FROM fact_transacciones WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""


def test_quantiles_within_rank_error(spark, sf001, odd):
    for base in (sf001, odd):
        _, rows = duckdb_rows(base, EXACT_AMOUNTS_SQL)
        exact = {(r[0], r[1]): r[2] for r in rows}
        got = activity.tx_amount_quantiles(spark, base).collect()
        assert len(got) == len(exact)
        for r in got:
            amounts = exact[(r["segment"], r["country_code"])]
            n = len(amounts)
            assert r["n"] == n
            for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_customers_within_five_percent(spark, sf001, odd):
    for base in (sf001, odd):
        _, rows = duckdb_rows(base, EXACT_DISTINCT_SQL)
        exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
        got = activity.approx_distinct_customers(spark, base).collect()
        assert len(got) == len(exact)
        for r in got:
            customers, transactions = exact[(r["month"], r["channel"])]
            assert r["transactions"] == transactions
            assert abs(r["customers"] - customers) <= 0.05 * customers
