"""Brute-force checks of connected components, nearest neighbours and the grouped AUC."""

import random

from tesoro.operators.auc import grouped_auc
from tesoro.operators.components import connected_labels
from tesoro.operators.dedup import distinct_transactions
from tesoro.operators.knn import nearest_neighbours
from tesoro.plans import entities


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    memberships = [(f"n{rng.randrange(300):03d}", f"k{rng.randrange(150)}") for _ in range(400)]
    by_key = {}
    for n, k in memberships:
        by_key.setdefault(k, []).append(n)
    pairs = [(ns[0], n) for ns in by_key.values() for n in ns]
    expected = _union_find(pairs)
    df = spark.createDataFrame(memberships, "node string, key string")
    got = dict(connected_labels(df).collect())
    assert got == expected


def test_entity_groups_on_odd_names(spark, tables):
    import datetime as dt
    write, base = tables
    d = dt.date(2015, 5, 5)
    # Made-up customer records for the test: case, padding and decomposed accents differ.
    rows = [
        ("BANK-EC-CLI-000003", "José  Pérez", "Quito", d), ("BANK-EC-CLI-000002", " JOSÉ PÉREZ ", "Quito", d),
        ("BANK-EC-CLI-000002", "José Pérez", "Quito", d), ("BANK-EC-CLI-000009", "Ana", "Quito", d),
        ("BANK-EC-CLI-000009", "Ana B", "Lima", d), ("BANK-EC-CLI-000005", "ana b", "Lima", d),
        ("BANK-EC-CLI-000007", "Solo", "Quito", d),
    ]
    write("dim_clientes", [(i, n, "Retail", "EC", "Ecuador", c, 700, "A", "Vigente", a, "m") for i, n, c, a in rows])
    got = {(r["customer_id"], r["customer_name"]): (r["group_id"], r["group_size"])
           for r in entities.customer_entity_groups(spark, base).collect()}
    assert got[("BANK-EC-CLI-000003", "José  Pérez")] == ("BANK-EC-CLI-000002", 3)
    assert got[("BANK-EC-CLI-000009", "Ana")] == ("BANK-EC-CLI-000005", 3)
    assert got[("BANK-EC-CLI-000007", "Solo")] == ("BANK-EC-CLI-000007", 1)
    clusters = {(r["normalized_name"], r["ids"], r["rows"]) for r in entities.customer_name_clusters(spark, base).collect()}
    assert ("josé pérez", 2, 3) in clusters and ("ana b", 2, 2) in clusters


def test_nearest_neighbours_match_brute_force(spark):
    import math
    rng = random.Random(11)
    pts = [(f"p{i:03d}", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(120)]
    pts += [("dup_a", 10.0, 10.0), ("dup_b", 10.0, 10.0), ("far", -89.9, 0.0)]

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
    expected = {}
    for p in pts:
        ds = sorted((hav(p, q), q[0]) for q in pts if q[0] != p[0])[:3]
        expected[p[0]] = [q for _, q in ds]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {}
    for r in nearest_neighbours(df, "id", "lat", "lon", k=3, start_cell=0.002).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == expected


def test_grouped_auc_matches_pairs(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.3)) for g in ("a", "b") for _ in range(300)]
    rows += [("c", 0.5, 1), ("c", 0.7, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in grouped_auc(df, ["g"], "s", "y", buckets=16).collect()}
    for g in ("a", "b"):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got[g] - u / (len(pos) * len(neg))) < 1e-12
    assert got["c"] is None


def test_split_hot_join_equals_plain_join(spark):
    from tesoro.operators.skew import split_hot_join
    fact = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"c{i}", i) for i in range(300)] + [(None, 1)],
                                 "k string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"c{i}", f"C{i}") for i in range(0, 300, 2)], "k string, a string")
    for how in ("left", "inner"):
        got = sorted(map(tuple, split_hot_join(fact, dim, "k", how).select("k", "v", "a").collect()),
                     key=lambda r: (str(r[0]), r[1]))
        want = sorted(map(tuple, fact.join(dim, "k", how).select("k", "v", "a").collect()),
                      key=lambda r: (str(r[0]), r[1]))
        assert got == want


def test_components_of_a_long_chain_a_star_and_loops(spark):
    from tesoro.operators.components import connected_components

    order = list(range(5001))
    random.Random(9).shuffle(order)
    edges = list(zip(order, order[1:])) + [(9000, 9001 + i) for i in range(300)] + [(7000, 7000), (None, 8000), (9001, 9000)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = {n: 0 for n in order} | {n: 9000 for n in range(9000, 9301)}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_distinct_transactions_bound_the_rows_of_a_task(spark):
    from pyspark.sql import functions as F

    tx = spark.range(4000).selectExpr("concat('T', id % 2000) as transaction_id", "id % 2000 % 3 as channel", "id as other")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    once = distinct_transactions(tx, ["channel"], task_rows=4000 // (10 * partitions))
    tasks = once.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 5 * partitions and sum(r["count"] for r in tasks) == 2000
    assert {tuple(r) for r in once.collect()} == {(f"T{i}", i % 3) for i in range(2000)}
