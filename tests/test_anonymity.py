"""The anonymous customer extract: groups are large enough, differ, and cannot be cut further."""

from collections import Counter, defaultdict

import pytest

from tesoro.operators.dedup import resolve_customers
from tesoro.plans.governance import anonymize_customers
from tesoro.sources.tables import read_table

GROUP = ["countries", "segments", "score_min", "score_max", "acquired_min", "acquired_max"]


def can_be_cut(rows, k):
    """Whether a limit or a single category divides the rows into two parts of at least k."""
    for trait in ("credit_score", "acquisition_date"):
        values = sorted(r[trait] for r in rows)
        if any(values[i - 1] != values[i] for i in range(k, len(values) - k + 1)):
            return True
    return any(k <= n <= len(rows) - k for trait in ("country_name", "segment") for n in Counter(r[trait] for r in rows).values())


@pytest.mark.parametrize("small", [5_000, 40])
def test_groups_keep_their_promise(spark, sf001, small):
    from pyspark.sql import functions as F
    from tesoro.config import SEGMENTS
    from tesoro.functions.classify import restore_case
    customers, k = read_table(spark, sf001, "dim_clientes"), 10
    own = resolve_customers(customers).withColumns({"segment": restore_case("segment", SEGMENTS),
                                                    "key": F.sha2(F.concat(F.lit("extract|"), "customer_id"), 256)})
    own = {r["key"]: r for r in own.collect()}
    out = anonymize_customers(customers, k, small=small).collect()
    assert {r["customer_key"] for r in out} == set(own) and len(out) == len(own)
    groups = defaultdict(list)
    for r in out:
        groups[tuple(str(r[c]) for c in GROUP)].append(r)
        assert (r["risk_profile"], r["kyc_status"]) == (own[r["customer_key"]]["risk_profile"], own[r["customer_key"]]["kyc_status"])
    for members in groups.values():
        rows = [own[r["customer_key"]] for r in members]
        first = members[0]
        assert len(rows) >= k and not can_be_cut(rows, k)
        assert first["countries"] == sorted({r["country_name"] for r in rows}) and first["segments"] == sorted({r["segment"] for r in rows})
        assert (first["score_min"], first["score_max"]) == (min(r["credit_score"] for r in rows), max(r["credit_score"] for r in rows))
        assert (first["acquired_min"], first["acquired_max"]) == (min(r["acquisition_date"] for r in rows), max(r["acquisition_date"] for r in rows))


def test_too_few_customers_give_no_rows(spark, sf001):
    customers = read_table(spark, sf001, "dim_clientes")
    assert anonymize_customers(customers.limit(9)).count() == 0
    assert anonymize_customers(customers.limit(0)).count() == 0
