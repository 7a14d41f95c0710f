"""Star Schema Benchmark style queries and the table layout that serves them.

The fact (``lineorder``) is order lines joined to their orders. The layout
job stores it bucketed on the part key and sorted by order date within each
bucket, stores ``part`` bucketed the same way, and keeps the small dimensions
as plain tables that Spark broadcasts where their size allows. A
fact-to-part join on the shared key then runs bucket by bucket without
shuffling either side, and date filters skip row groups by their min/max
statistics.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.layout import REPLICATED_BYTES, replicate, write_colocated
from starloom.session import new_run_dir
from starloom.tables import read_table


def discount_percent(c: str = "l_discount") -> F.Column:
    """Fractional discount as whole percent, rounded half away from zero."""
    return F.round(F.col(c) * 100).cast("int")


def lineorder(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """The benchmark fact: one row per order line with an order."""
    return (lineitem.join(orders.select("o_orderkey", "o_custkey", "o_orderdate"),
                          F.col("l_orderkey") == F.col("o_orderkey"), "inner")
            .select(F.col("l_orderkey").alias("order_key"),
                    F.col("l_linenumber").alias("line_number"),
                    F.col("o_custkey").alias("cust_key"),
                    F.col("l_partkey").alias("part_key"),
                    F.col("l_suppkey").alias("supp_key"),
                    F.col("o_orderdate").cast("timestamp").alias("order_date"),
                    F.col("l_quantity").alias("quantity"),
                    F.col("l_extendedprice").alias("extended_price"),
                    discount_percent().alias("discount"),
                    (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")))


def _geography(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nation key with its region name."""
    return (nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
           .select("n_nationkey", "r_name"))


def _region_of(table: DataFrame, key: str, nationkey: str, geo: DataFrame, name: str) -> DataFrame:
    return (table.select(key, nationkey)
            .join(geo, F.col(nationkey) == F.col("n_nationkey"), "inner")
            .select(key, F.col("r_name").alias(name)))


def ssb_one_dim(lineitem: DataFrame, orders: DataFrame, year: int = 1997) -> DataFrame:
    """Revenue gained from discounts of 1-3% on orders of under 24 units in ``year``.

    The year is a half-open date range on ``orders`` and the quantity bound a
    plain comparison on ``lineitem``, so both reach the Parquet scans.
    """
    start, end = _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1)
    o = orders.where((F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)))
    l = (lineitem.where(F.col("l_quantity") < 24)
         .withColumn("_disc", discount_percent()).where(F.col("_disc").between(1, 3)))
    return (l.join(o.select("o_orderkey"), F.col("l_orderkey") == F.col("o_orderkey"), "inner")
            .agg(F.sum(F.col("l_extendedprice") * F.col("_disc")).cast("double").alias("revenue")))


def ssb_two_dim(lineitem, orders, part, supplier, nation, region, category: str = "ECONOMY",
                supplier_region: str = "AMERICA") -> DataFrame:
    """Revenue by order year and brand for one part category and one supplier region."""
    parts = part.where(F.col("p_type") == category).select("p_partkey", F.col("p_brand").alias("brand"))
    sups = (_region_of(supplier, "s_suppkey", "s_nationkey", _geography(nation, region), "s_region")
            .where(F.col("s_region") == supplier_region).select("s_suppkey"))
    fact = (lineitem.select("l_orderkey", "l_partkey", "l_suppkey",
                            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rev"))
            .join(parts, F.col("l_partkey") == F.col("p_partkey"), "inner")
            .join(sups, F.col("l_suppkey") == F.col("s_suppkey"), "inner")
            .join(orders.select("o_orderkey", "o_orderdate"),
                  F.col("l_orderkey") == F.col("o_orderkey"), "inner"))
    return (fact.groupBy(F.year("o_orderdate").alias("year"), "brand")
            .agg(F.sum("rev").alias("revenue")))


def ssb_drill(lineitem, orders, customer, supplier, nation, region,
              cities=("AMERICA", "ASIA"), year: int = 1997, month: int = 12) -> DataFrame:
    """Revenue by customer city, supplier city and year for two cities in one month."""
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    geo = _geography(nation, region)
    custs = (_region_of(customer, "c_custkey", "c_nationkey", geo, "customer_city")
             .where(F.col("customer_city").isin(list(cities))))
    sups = (_region_of(supplier, "s_suppkey", "s_nationkey", geo, "supplier_city")
            .where(F.col("supplier_city").isin(list(cities))))
    o = (orders.where((F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)))
         .select("o_orderkey", "o_custkey", "o_orderdate")
         .join(custs, F.col("o_custkey") == F.col("c_custkey"), "inner"))
    fact = (lineitem.select("l_orderkey", "l_suppkey",
                            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rev"))
            .join(o, F.col("l_orderkey") == F.col("o_orderkey"), "inner")
            .join(sups, F.col("l_suppkey") == F.col("s_suppkey"), "inner"))
    return (fact.groupBy("customer_city", "supplier_city", F.year("o_orderdate").alias("year"))
            .agg(F.sum("rev").alias("revenue"))
            .orderBy(F.col("year").asc(), F.col("revenue").desc()))


def colocated_revenue(fact: DataFrame, part: DataFrame) -> DataFrame:
    """Discount revenue per order date over a fact and part that share the part key."""
    return (fact.join(part.select("p_partkey"), F.col("part_key") == F.col("p_partkey"), "inner")
            .groupBy("order_date")
            .agg(F.sum(F.col("extended_price") * F.col("discount")).alias("revenue"))
            .orderBy(F.col("order_date").asc_nulls_first()))


def two_dim_on_layout(fact: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame,
                      category: str = "ECONOMY", supplier_region: str = "AMERICA",
                      replicated_bytes: int = REPLICATED_BYTES) -> DataFrame:
    """:func:`ssb_two_dim` over the stored layout: the part is joined bucket by bucket, and suppliers come to the
    facts as long as they are small enough to replicate."""
    small = replicate(supplier, replicated_bytes)
    parts = part.where(F.col("p_type") == category).select("p_partkey", F.col("p_brand").alias("brand"))
    sums = (fact.join(parts, F.col("part_key") == F.col("p_partkey"))
            .join(small, F.col("supp_key") == F.col("s_suppkey"))
            .groupBy("s_nationkey", F.year("order_date").alias("year"), "brand").agg(F.sum("revenue").alias("revenue")))
    nations = _geography(nation, region).where(F.col("r_name") == supplier_region)
    return (sums.join(nations, F.col("s_nationkey") == F.col("n_nationkey")).groupBy("year", "brand")
            .agg(F.sum("revenue").alias("revenue")))


def write_layout(tables: dict[str, DataFrame], location: str, buckets: int | None = None,
                 database: str | None = None) -> dict[str, str]:
    """Store the benchmark tables under ``location`` and register them in the catalog.

    Fact and part are bucketed on the part key into ``buckets`` buckets (as
    many as ``spark.sql.shuffle.partitions`` by default; each is written by one
    task and sorted, the fact by order date); the other dimensions are
    stored plain. Returns the table names.
    """
    spark = tables["lineitem"].sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = database or f"starloom_ssb_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    names = {"lineorder": f"{db}.lineorder", "part": f"{db}.part"}
    write_colocated(lineorder(tables["lineitem"], tables["orders"]), names["lineorder"], "part_key",
                    buckets, f"{location}/lineorder", sort_by=["order_date"])
    write_colocated(tables["part"], names["part"], "p_partkey", buckets, f"{location}/part",
                    sort_by=["p_partkey"])
    for dim in ("supplier", "customer", "nation", "region"):
        if dim in tables:
            names[dim] = f"{db}.{dim}"
            (tables[dim].write.mode("overwrite").format("parquet")
             .option("path", f"{location}/{dim}").saveAsTable(names[dim]))
    return names


# ---------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def ssb_one_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_one_dim(*_t(spark, root, "lineitem", "orders"))


def ssb_two_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_two_dim(*_t(spark, root, "lineitem", "orders", "part", "supplier", "nation", "region"))


def ssb_two_dim_on_layout_job(spark: SparkSession, root: str) -> DataFrame:
    names = _layout(spark, root)
    return two_dim_on_layout(*[spark.table(names[t]) for t in ("lineorder", "part", "supplier", "nation", "region")])


def ssb_drill_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_drill(*_t(spark, root, "lineitem", "orders", "customer", "supplier", "nation", "region"))


def _layout(spark: SparkSession, root: str) -> dict[str, str]:
    names = ["lineitem", "orders", "part", "supplier", "customer", "nation", "region"]
    return write_layout(dict(zip(names, _t(spark, root, *names))), new_run_dir(spark, "ssb_layout"))


def ssb_colocated_job(spark: SparkSession, root: str) -> DataFrame:
    names = _layout(spark, root)
    return colocated_revenue(spark.table(names["lineorder"]), spark.table(names["part"]))


def ssb_colocated_plain_job(spark: SparkSession, root: str) -> DataFrame:
    """The co-located query over the plain tables, for comparison with the layout."""
    fact = lineorder(*_t(spark, root, "lineitem", "orders"))
    return colocated_revenue(fact, read_table(spark, root, "part"))


def ssb_table_layout_job(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(_layout(spark, root)["lineorder"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SSB_ONE_DIM_SQL = """
SELECT CAST(sum(l.l_extendedprice * round(l.l_discount * 100)) AS DOUBLE) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE year(o.o_orderdate) = 1997 AND round(l.l_discount * 100) BETWEEN 1 AND 3 AND l.l_quantity < 24
"""

SSB_TWO_DIM_SQL = """
SELECT year(o.o_orderdate) AS year, p.p_brand AS brand, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'ECONOMY' AND r.r_name = 'AMERICA'
GROUP BY 1, 2
"""

SSB_TWO_DIM_ON_LAYOUT_SQL = SSB_TWO_DIM_SQL

SSB_DRILL_SQL = """
SELECT cr.r_name AS customer_city, sr.r_name AS supplier_city, year(o.o_orderdate) AS year,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN region cr ON cn.n_regionkey = cr.r_regionkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
JOIN region sr ON sn.n_regionkey = sr.r_regionkey
WHERE cr.r_name IN ('AMERICA', 'ASIA') AND sr.r_name IN ('AMERICA', 'ASIA')
  AND o.o_orderdate >= TIMESTAMP '1997-12-01' AND o.o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY 1, 2, 3 ORDER BY year, revenue DESC
"""

SSB_COLOCATED_SQL = """
SELECT o.o_orderdate AS order_date, sum(l.l_extendedprice * round(l.l_discount * 100)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SSB_COLOCATED_PLAIN_SQL = SSB_COLOCATED_SQL

SSB_TABLE_LAYOUT_SQL = """
SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, o.o_custkey AS cust_key,
       l.l_partkey AS part_key, l.l_suppkey AS supp_key, o.o_orderdate AS order_date,
       l.l_quantity AS quantity, l.l_extendedprice AS extended_price,
       CAST(round(l.l_discount * 100) AS INTEGER) AS discount,
       l.l_extendedprice * (1 - l.l_discount) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
"""
