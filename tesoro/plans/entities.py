"""Entity resolution over customer records and the branch network's nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators.components import connected_labels
from ..operators.dedup import resolve_customers
from ..operators.knn import nearest_neighbours
from ..operators.nearest import nearest_distance
from ..sources.tables import read_table
from ..session import work_root


def customer_name_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names held by two or more customer ids in a country."""
    c = read_table(spark, base_dir, "dim_clientes").where(F.col("country_code").isNotNull())
    c = c.withColumn("normalized_name", normalize_name("customer_name"))
    g = c.groupBy("country_code", "normalized_name").agg(
        F.countDistinct("customer_id").alias("ids"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("ids") >= 2)


NORMALIZED_NAME_SQL = "regexp_replace(regexp_replace(lower(nfc_normalize(customer_name)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

CUSTOMER_NAME_CLUSTERS_SQL = f"""
SELECT country_code, {NORMALIZED_NAME_SQL} AS normalized_name, COUNT(DISTINCT customer_id) AS ids, COUNT(*) AS rows
FROM dim_clientes WHERE country_code IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT customer_id) >= 2
"""


def customer_entity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group customer records linked by a shared id or by the same normalised name, city and acquisition date.

    Records sharing an id are one node; an identity key (normalised name, city,
    date) links the ids that carry it. The group id is the smallest customer_id
    of the connected component.
    """
    work_root(spark)
    records = (read_table(spark, base_dir, "dim_clientes")
               .select("customer_id", "customer_name", "city", "acquisition_date").distinct())
    keyed = records.withColumn("_key", F.when(
        F.col("customer_name").isNotNull() & F.col("city").isNotNull() & F.col("acquisition_date").isNotNull(),
        F.to_json(F.struct(normalize_name("customer_name").alias("n"), "city", "acquisition_date"))))
    keyed = keyed.checkpoint()
    linking = (keyed.where(F.col("_key").isNotNull() & F.col("customer_id").isNotNull())
               .groupBy("_key").agg(F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi"))
               .where(F.col("_lo") < F.col("_hi")).select("_key"))
    memberships = keyed.join(linking, "_key", "left_semi").select(F.col("customer_id").alias("node"),
                                                                   F.col("_key").alias("key"))
    labels = connected_labels(memberships)
    grouped = keyed.join(labels.withColumnRenamed("node", "customer_id"), "customer_id", "left").withColumn(
        "group_id", F.coalesce(F.col("label"), F.col("customer_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "customer_name", "city", "acquisition_date",
                                                  "group_id", "group_size")


def branch_nearest(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each branch, its k nearest other branches by great-circle distance (6371 km sphere)."""
    work_root(spark)
    b = read_table(spark, base_dir, "dim_sucursales")
    once = b.groupBy("branch_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("branch_id")
    pts = (b.join(once, "branch_id", "left_semi")
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("branch_id").isNotNull())
           .select("branch_id", "latitude", "longitude"))
    return nearest_neighbours(pts, "branch_id", "latitude", "longitude", k=k)


BRANCH_NEAREST_SQL = """
WITH p AS (SELECT branch_id, latitude, longitude FROM dim_sucursales
           WHERE branch_id IN (SELECT branch_id FROM dim_sucursales GROUP BY 1 HAVING COUNT(*) = 1)
             AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.branch_id, b.branch_id AS neighbor_id,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.branch_id <> b.branch_id),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY distance_km, neighbor_id) AS rank FROM d)
SELECT branch_id, CAST(rank AS BIGINT) AS rank, neighbor_id, distance_km FROM r WHERE rank <= 3
"""


def branch_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and branches per configured country and city; ``covered`` is false where no branch is.

    Customers count once per id with their resolved country and city; branches
    count distinct branch ids. Rows with a country outside the settings are
    left out.
    """
    from ..operators.broadcast import bounded_broadcast
    from ..operators.dedup import resolve_customers

    codes = bounded_broadcast(read_table(spark, base_dir, "dim_paises").select("country_code").distinct())
    customers = (resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["country_code", "city"])
                 .join(codes, "country_code", "left_semi").groupBy("country_code", "city")
                 .agg(F.count(F.lit(1)).alias("customers")))
    branches = (read_table(spark, base_dir, "dim_sucursales").join(codes, "country_code", "left_semi")
                .groupBy("country_code", "city").agg(F.countDistinct("branch_id").alias("branches")))
    cond = [customers[c].eqNullSafe(branches[c]) for c in ("country_code", "city")]
    joined = customers.join(branches, cond, "full")
    return joined.select(F.coalesce(customers["country_code"], branches["country_code"]).alias("country_code"),
                         F.coalesce(customers["city"], branches["city"]).alias("city"),
                         F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                         F.coalesce("branches", F.lit(0)).cast("bigint").alias("branches"),
                         (F.coalesce("branches", F.lit(0)) > 0).alias("covered"))


BRANCH_COVERAGE_GAPS_SQL = """
WITH c AS (SELECT customer_id, arg_min_null(country_code, (acquisition_date, customer_name)) AS country_code,
             arg_min_null(city, (acquisition_date, customer_name)) AS city FROM dim_clientes GROUP BY 1),
cc AS (SELECT country_code, city, COUNT(*) AS customers FROM c
       WHERE country_code IN (SELECT country_code FROM dim_paises) GROUP BY 1, 2),
b AS (SELECT country_code, city, COUNT(DISTINCT branch_id) AS branches FROM dim_sucursales
      WHERE country_code IN (SELECT country_code FROM dim_paises) GROUP BY 1, 2)
SELECT COALESCE(cc.country_code, b.country_code) AS country_code, COALESCE(cc.city, b.city) AS city,
  CAST(COALESCE(customers, 0) AS BIGINT) AS customers, CAST(COALESCE(branches, 0) AS BIGINT) AS branches,
  COALESCE(branches, 0) > 0 AS covered
FROM cc FULL OUTER JOIN b ON cc.country_code IS NOT DISTINCT FROM b.country_code AND cc.city IS NOT DISTINCT FROM b.city
"""


def branch_reach(spark: SparkSession, base_dir: str, distance: float = 100.0) -> DataFrame:
    """Customers whose city lies farther than ``distance`` km from every branch.

    Distances are worked out once per city; customers of a city without coordinates are left out.
    """
    cities = nearest_distance(read_table(spark, base_dir, "dim_ciudades"), read_table(spark, base_dir, "dim_sucursales"), "city")
    customers = resolve_customers(read_table(spark, base_dir, "dim_clientes"), ["country_code", "city"])
    return customers.join(cities.where(F.col("distance_km") > distance), "city").select(
        "customer_id", "country_code", "city", "distance_km")


BRANCH_REACH_SQL = """
WITH c AS (
  SELECT customer_id, arg_min_null(country_code, (acquisition_date, customer_name)) AS country_code,
    arg_min_null(city, (acquisition_date, customer_name)) AS city
  FROM dim_clientes GROUP BY customer_id),
d AS (
  SELECT p.city, MIN(2 * 6371 * asin(sqrt(LEAST(1, pow(sin(radians(b.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - p.longitude) / 2), 2))))) AS distance_km
  FROM dim_ciudades p, dim_sucursales b
  WHERE NOT isnan(p.latitude) AND NOT isnan(p.longitude) AND NOT isnan(b.latitude) AND NOT isnan(b.longitude) GROUP BY p.city)
SELECT customer_id, country_code, city, distance_km FROM c JOIN d USING (city) WHERE distance_km > 100
"""
