"""Rental sales warehouse: a star (date, customer, product and store dimensions
plus a sales fact) built from normalized order data, and the revenue questions
asked of it: cubes, slices, dices and top-k rankings.

The normalized order tables stand in for the rental system: a payment is an
order line (``lineitem`` joined to ``orders``), a film is a ``part``, a store
is a ``supplier``, a customer's city is its ``nation`` and a country is a
``region``. Amounts are order-line prices rounded to cents as
``decimal(18,2)``, so sums are exact.

Scale notes: the only large join is order line to order, which Spark runs as a
shuffle join on the order key; the dimension chains (supplier, nation,
region) are joined after the dimensions themselves are reduced to one row per
key, and every grouping is aggregated partially before its shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import date_key, is_weekend, load_stamp
from starloom.operators.aggregates import cube, cuboid, grouping_sets, top_k, union_subtotals
from starloom.operators.quality import check_foreign_key, warn_failures
from starloom.session import new_run_dir
from starloom.sources.files import write_parquet
from starloom.tables import read_table

AMOUNT = "decimal(18,2)"
REVENUE = "decimal(28,2)"
DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def whole_cents(c) -> F.Column:
    """A price in whole cents (a long), rounded half away from zero.

    Sums of longs run on primitive arithmetic, while sums of ``decimal(18,2)``
    widen to ``decimal(28,2)`` and run on arbitrary-precision numbers.
    """
    price = F.col(c) if isinstance(c, str) else c
    return F.round(F.round(price, 2) * 100).cast("long")


def as_revenue(total_cents) -> F.Column:
    """A sum of whole cents as ``decimal(28,2)``."""
    c = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    return (c.cast("decimal(28,0)") / F.lit(100)).cast(REVENUE)


def payments(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line with an order: amount in whole cents, order date
    and the foreign keys."""
    return (lineitem.select("l_orderkey", "l_partkey", "l_suppkey",
                            whole_cents("l_extendedprice").alias("amount"))
            .join(orders.select("o_orderkey", "o_custkey", "o_orderdate"),
                  F.col("l_orderkey") == F.col("o_orderkey"), "inner"))


def store_country(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Supplier key with its nation (city) and region (country)."""
    return (supplier.select("s_suppkey", "s_name", "s_nationkey")
            .join(nation, F.col("s_nationkey") == F.col("n_nationkey"), "inner")
            .join(region, F.col("n_regionkey") == F.col("r_regionkey"), "inner"))


def customer_city(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Customer key with its city id and name (the customer's nation)."""
    return (customer.select("c_custkey", "c_nationkey")
            .join(nation.select("n_nationkey", "n_name"),
                  F.col("c_nationkey") == F.col("n_nationkey"), "inner")
            .select("c_custkey", F.col("n_nationkey").alias("city_id"), F.col("n_name").alias("city")))


def payments_by_city(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Payments with the customer's city, which is looked up once per order and not once per line."""
    placed = (orders.select("o_orderkey", "o_custkey", "o_orderdate")
              .join(customer_city(customer, nation), F.col("o_custkey") == F.col("c_custkey"), "inner"))
    return (lineitem.select("l_orderkey", "l_partkey", whole_cents("l_extendedprice").alias("amount"))
            .join(placed.select("o_orderkey", "o_orderdate", "city"), F.col("l_orderkey") == F.col("o_orderkey"), "inner"))


# ---------------------------------------------------------------- cubes

def revenue_cube(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame, nation: DataFrame,
                 region: DataFrame) -> DataFrame:
    """Revenue by order month and store country with every subtotal and the grand total."""
    # The input is already one row per (month, supplier), so the cube expands
    # those rows directly instead of reducing them once more.
    out = cube(_month_country(lineitem, orders, supplier, nation, region), ["month", "country"],
               "amount", name="revenue", pre_aggregate=False)
    return out.select("month", "country", "month_total", "country_total",
                      as_revenue("revenue").alias("revenue"))


def _month_country(lineitem, orders, supplier, nation, region) -> DataFrame:
    """Amounts per (order month, store country).

    Payments are first summed per (month, supplier), which partial aggregation
    shrinks before any shuffle, so the join to the supplier geography moves one
    row per month and supplier instead of one per order line.
    """
    stores = store_country(supplier, nation, region).select("s_suppkey", F.col("r_name").alias("country"))
    per_store = (payments(lineitem, orders)
                 .groupBy(F.month("o_orderdate").alias("month"), "l_suppkey")
                 .agg(F.sum("amount").alias("amount")))
    return (per_store.join(stores, F.col("l_suppkey") == F.col("s_suppkey"), "inner")
            .select("month", "country", "amount"))


REVENUE_SETS = [["month", "country"], ["month"], ["country"], []]


def revenue_grouping_sets(lineitem, orders, supplier, nation, region) -> DataFrame:
    """The cube's cells as four explicit grouping sets, computed in one scan."""
    out = grouping_sets(_month_country(lineitem, orders, supplier, nation, region), REVENUE_SETS,
                        "amount")
    return out.select("month", "country", "month_total", "country_total",
                      as_revenue("revenue").alias("revenue"))


def revenue_subtotals_by_union(lineitem, orders, supplier, nation, region) -> DataFrame:
    """The cube's cells as four grouped sums unioned (four aggregations of one
    input), kept to compare against the single-scan cube."""
    out = union_subtotals(_month_country(lineitem, orders, supplier, nation, region), REVENUE_SETS,
                          "amount")
    return out.select("month", "country", "month_total", "country_total",
                      as_revenue("revenue").alias("revenue"))


def rental_cells(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                 nation: DataFrame) -> DataFrame:
    """Payments labelled with day of month, film rating and customer city."""
    return (payments_by_city(lineitem, orders, customer, nation)
            .join(part.select("p_partkey", F.col("p_type").alias("rating")),
                  F.col("l_partkey") == F.col("p_partkey"), "inner")
            .select(F.dayofmonth("o_orderdate").alias("day"), "rating", "city", "amount"))


def _cells_out(df: DataFrame) -> DataFrame:
    return df.select("day", "rating", "city", as_revenue("revenue").alias("revenue"))


def revenue_base_cuboid(lineitem, orders, part, customer, nation) -> DataFrame:
    """Revenue at the finest grain: day of month, film rating and customer city."""
    cells = rental_cells(lineitem, orders, part, customer, nation)
    return _cells_out(cuboid(cells, ["day", "rating", "city"], "amount"))


def revenue_slice(lineitem, orders, part, customer, nation, rating: str = "ECONOMY") -> DataFrame:
    """One rating fixed; the filter is applied to ``part`` before it is joined."""
    cells = rental_cells(lineitem, orders, part.where(F.col("p_type") == rating), customer, nation)
    return _cells_out(cuboid(cells, ["day", "rating", "city"], "amount"))


def revenue_dice(lineitem, orders, part, customer, nation,
                 ratings=("ECONOMY", "PROMO"), cities=("NATION_1", "NATION_5"),
                 days=(1, 15, 30)) -> DataFrame:
    """Ratings, cities and days restricted to value lists, each filter pushed to its own table."""
    cells = rental_cells(lineitem, orders.where(F.dayofmonth("o_orderdate").isin(list(days))),
                         part.where(F.col("p_type").isin(list(ratings))), customer,
                         nation.where(F.col("n_name").isin(list(cities))))
    return _cells_out(cuboid(cells, ["day", "rating", "city"], "amount"))


# ---------------------------------------------------------------- dimensions

def dim_date(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per date that has a payment, with calendar parts and a weekend flag.

    Order lines are reduced to their distinct order keys before the join, so the
    join moves one row per order rather than one per line.
    """
    paid = lineitem.select(F.col("l_orderkey").alias("o_orderkey")).distinct()
    dates = (orders.select("o_orderkey", F.to_date("o_orderdate").alias("date"))
             .where(F.col("date").isNotNull())
             .join(paid, "o_orderkey", "left_semi")
             .select("date").distinct())
    return dates.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        F.weekofyear("date").cast("smallint").alias("week"),
        is_weekend("date").alias("is_weekend"))


def dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame,
                 as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer with flattened geography; validity dates are the load stamp."""
    stamp = load_stamp(as_of)
    return (customer
            .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "inner")
            .join(region, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
            .select(F.col("c_custkey").alias("customer_key"), F.col("c_custkey").alias("customer_id"),
                    F.col("c_name").alias("name"), F.col("c_mktsegment").alias("market_segment"),
                    F.col("n_name").alias("city"), F.col("r_name").alias("country"),
                    stamp.alias("start_date"), stamp.alias("end_date")))


def dim_product(part: DataFrame, nation: DataFrame) -> DataFrame:
    """Film with its language and an optional original language: one nation
    table joined in two roles, the optional one by left join."""
    lang = nation.select(F.col("n_nationkey").alias("_lang_key"), F.col("n_name").alias("language"))
    orig = nation.select(F.col("n_nationkey").alias("_orig_key"),
                         F.col("n_name").alias("original_language"))
    films = part.withColumns({
        "_lang": F.pmod(F.col("p_size"), F.lit(25)),
        "_orig": F.when(F.pmod(F.col("p_size"), F.lit(3)) == 0, F.pmod(F.col("p_size") + 7, F.lit(25))),
    })
    return (films.join(lang, F.col("_lang") == F.col("_lang_key"), "inner")
            .join(orig, F.col("_orig") == F.col("_orig_key"), "left")
            .select(F.col("p_partkey").alias("movie_key"), F.col("p_partkey").alias("film_id"),
                    F.col("p_name").alias("title"), F.col("p_type").alias("rating"),
                    F.col("p_retailprice").alias("rental_rate"), "language", "original_language"))


def dim_store(supplier: DataFrame, nation: DataFrame, region: DataFrame,
              as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store with its manager and geography; validity dates are the load stamp."""
    stamp = load_stamp(as_of)
    return (store_country(supplier, nation, region)
            .select(F.col("s_suppkey").alias("store_key"), F.col("s_suppkey").alias("store_id"),
                    F.col("s_name").alias("manager_name"), F.col("n_name").alias("city"),
                    F.col("r_name").alias("country"), stamp.alias("start_date"),
                    stamp.alias("end_date")))


def fact_sales(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment with a date: four dimension keys and the amount."""
    pay = payments(lineitem, orders).where(F.col("o_orderdate").isNotNull())
    return pay.select(
        F.monotonically_increasing_id().alias("sales_key"),
        date_key("o_orderdate").alias("date_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("l_partkey").alias("movie_key"),
        F.col("l_suppkey").alias("store_key"),
        (F.col("amount").cast("decimal(18,0)") / F.lit(100)).cast(AMOUNT).alias("sales_amount"))


def build_rental_star(tables: dict[str, DataFrame], out: str,
                      as_of: _dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the four dimensions and the sales fact under ``out`` and check the
    fact's keys against the dimensions; returns the table paths."""
    t = tables
    dims = {
        "dim_date": dim_date(t["lineitem"], t["orders"]),
        "dim_customer": dim_customer(t["customer"], t["nation"], t["region"], as_of),
        "dim_product": dim_product(t["part"], t["nation"]),
        "dim_store": dim_store(t["supplier"], t["nation"], t["region"], as_of),
    }
    paths = {name: f"{out}/{name}" for name in [*dims, "fact_sales"]}
    for name, df in dims.items():
        write_parquet(df, paths[name])
    write_parquet(fact_sales(t["lineitem"], t["orders"]), paths["fact_sales"])
    spark = t["lineitem"].sparkSession
    fact = spark.read.parquet(paths["fact_sales"])
    read = {n: spark.read.parquet(p) for n, p in paths.items()}
    report = (check_foreign_key(fact, read["dim_date"], {"date_key": "date_key"}, "fact_sales")
              .unionByName(check_foreign_key(fact, read["dim_customer"],
                                             {"customer_key": "customer_key"}, "fact_sales"))
              .unionByName(check_foreign_key(fact, read["dim_product"],
                                             {"movie_key": "movie_key"}, "fact_sales"))
              .unionByName(check_foreign_key(fact, read["dim_store"],
                                             {"store_key": "store_key"}, "fact_sales")))
    write_parquet(report, f"{out}/_key_checks")
    paths["key_checks"] = f"{out}/_key_checks"
    return paths


# ---------------------------------------------------------------- questions

def top_grossing_products(lineitem, orders, part, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest revenue (parts sharing a name share a title).

    Revenue is summed per part before the join to ``part``; that aggregate is
    already partitioned on the part key, so only ``part`` moves for the join.
    """
    per_part = payments(lineitem, orders).groupBy("l_partkey").agg(F.sum("amount").alias("amount"))
    rev = (per_part.join(part.select("p_partkey", F.col("p_name").alias("title")),
                         F.col("l_partkey") == F.col("p_partkey"), "inner")
           .groupBy("title").agg(as_revenue(F.sum("amount")).alias("revenue")))
    return top_k(rev, [F.col("revenue").desc(), F.col("title").asc()], k).select("rank", "title", "revenue")


def top_grossing_places(lineitem, orders, customer, nation, k: int = 10) -> DataFrame:
    """The ``k`` customer cities with the highest revenue, grouped by city id and name.

    Revenue is summed per customer before the customer join.
    """
    per_customer = (payments(lineitem, orders).groupBy("o_custkey")
                    .agg(F.sum("amount").alias("amount")))
    rev = (per_customer
           .join(customer_city(customer, nation), F.col("o_custkey") == F.col("c_custkey"), "inner")
           .groupBy("city_id", "city").agg(as_revenue(F.sum("amount")).alias("revenue")))
    return (top_k(rev, [F.col("revenue").desc(), F.col("city_id").asc()], k)
            .select("rank", "city_id", "city", "revenue"))


def revenue_by_month(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per month number, all years merged, highest first.

    Order lines are summed per order before the join; that aggregate is already
    partitioned on the order key, so only ``orders`` is shuffled for the join.
    """
    per_order = (lineitem.groupBy("l_orderkey")
                 .agg(F.sum(whole_cents("l_extendedprice")).alias("amount")))
    months = (orders.where(F.col("o_orderdate").isNotNull())
              .select("o_orderkey", F.month("o_orderdate").alias("month")))
    return (per_order.join(months, F.col("l_orderkey") == F.col("o_orderkey"), "inner")
            .groupBy("month").agg(as_revenue(F.sum("amount")).alias("revenue"))
            .orderBy(F.col("revenue").desc(), "month"))


def revenue_by_product_place_month(lineitem, orders, part, customer, nation, k: int = 10) -> DataFrame:
    """Revenue by title, customer city and month; the first ``k`` by month, then revenue."""
    rev = (payments_by_city(lineitem, orders.where(F.col("o_orderdate").isNotNull()), customer, nation)
           .join(part.select("p_partkey", F.col("p_name").alias("title")),
                 F.col("l_partkey") == F.col("p_partkey"), "inner")
           .groupBy("title", "city", F.month("o_orderdate").alias("month"))
           .agg(as_revenue(F.sum("amount")).alias("revenue")))
    order = [F.col("month").asc(), F.col("revenue").desc(), F.col("title").asc(), F.col("city").asc()]
    return top_k(rev, order, k).select("rank", "title", "city", "month", "revenue")


def addresses_by_district(customer: DataFrame, nation: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts (nations) holding the most customer addresses (rows, not a key sum)."""
    counts = (customer.select("c_nationkey")
              .join(nation.select("n_nationkey", F.col("n_name").alias("district")),
                    F.col("c_nationkey") == F.col("n_nationkey"), "inner")
              .groupBy("district").agg(F.count(F.lit(1)).alias("addresses")))
    return (top_k(counts, [F.col("addresses").desc(), F.col("district").asc()], k)
            .select("rank", "district", "addresses"))


# ---------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_cube(*_t(spark, root, "lineitem", "orders", "supplier", "nation", "region"))


def revenue_grouping_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_grouping_sets(*_t(spark, root, "lineitem", "orders", "supplier", "nation", "region"))


def revenue_subtotals_by_union_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_subtotals_by_union(
        *_t(spark, root, "lineitem", "orders", "supplier", "nation", "region"))


def revenue_base_cuboid_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_base_cuboid(*_t(spark, root, "lineitem", "orders", "part", "customer", "nation"))


def revenue_slice_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_slice(*_t(spark, root, "lineitem", "orders", "part", "customer", "nation"))


def revenue_dice_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_dice(*_t(spark, root, "lineitem", "orders", "part", "customer", "nation"))


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(*_t(spark, root, "lineitem", "orders"))


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(*_t(spark, root, "customer", "nation", "region"))


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_product(*_t(spark, root, "part", "nation"))


def dim_store_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_store(*_t(spark, root, "supplier", "nation", "region"))


def rental_star_build_job(spark: SparkSession, root: str) -> DataFrame:
    names = ["lineitem", "orders", "customer", "part", "supplier", "nation", "region"]
    tables = dict(zip(names, _t(spark, root, *names)))
    paths = build_rental_star(tables, new_run_dir(spark, "rental_star"))
    warn_failures(spark.read.parquet(paths["key_checks"]))
    return spark.read.parquet(paths["fact_sales"])


def top_grossing_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_grossing_products(*_t(spark, root, "lineitem", "orders", "part"))


def top_grossing_places_job(spark: SparkSession, root: str) -> DataFrame:
    return top_grossing_places(*_t(spark, root, "lineitem", "orders", "customer", "nation"))


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month(*_t(spark, root, "lineitem", "orders"))


def revenue_by_product_place_month_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_product_place_month(
        *_t(spark, root, "lineitem", "orders", "part", "customer", "nation"))


def addresses_by_district_job(spark: SparkSession, root: str) -> DataFrame:
    return addresses_by_district(*_t(spark, root, "customer", "nation"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# The same questions stated over the raw tables, used by the tests as an
# independent statement of each result.

_PAYMENTS_SQL = """
    SELECT l.l_partkey, l.l_suppkey, o.o_custkey, o.o_orderdate,
           CAST(round(l.l_extendedprice, 2) AS DECIMAL(18,2)) AS amount
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey"""

REVENUE_CUBE_SQL = f"""
WITH pay AS ({_PAYMENTS_SQL})
SELECT month(p.o_orderdate) AS month, r.r_name AS country,
       grouping(month(p.o_orderdate)) = 1 AS month_total, grouping(r.r_name) = 1 AS country_total,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
FROM pay p JOIN supplier s ON p.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY CUBE (month(p.o_orderdate), r.r_name)
"""

REVENUE_GROUPING_SETS_SQL = REVENUE_CUBE_SQL
REVENUE_SUBTOTALS_BY_UNION_SQL = REVENUE_CUBE_SQL

_CELLS_SQL = f"""
    SELECT dayofmonth(p.o_orderdate) AS day, pt.p_type AS rating, n.n_name AS city, p.amount
    FROM ({_PAYMENTS_SQL}) p JOIN part pt ON p.l_partkey = pt.p_partkey
    JOIN customer c ON p.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey"""

REVENUE_BASE_CUBOID_SQL = f"""
SELECT day, rating, city, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_CELLS_SQL}) GROUP BY day, rating, city
"""

REVENUE_SLICE_SQL = f"""
SELECT day, rating, city, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_CELLS_SQL}) WHERE rating = 'ECONOMY' GROUP BY day, rating, city
"""

REVENUE_DICE_SQL = f"""
SELECT day, rating, city, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_CELLS_SQL})
WHERE rating IN ('ECONOMY', 'PROMO') AND city IN ('NATION_1', 'NATION_5') AND day IN (1, 15, 30)
GROUP BY day, rating, city
"""

DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(CAST(o.o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(o.o_orderdate AS DATE) AS date,
       CAST(year(o.o_orderdate) AS SMALLINT) AS year, CAST(quarter(o.o_orderdate) AS SMALLINT) AS quarter,
       CAST(month(o.o_orderdate) AS SMALLINT) AS month, CAST(day(o.o_orderdate) AS SMALLINT) AS day,
       CAST(weekofyear(o.o_orderdate) AS SMALLINT) AS week,
       dayofweek(o.o_orderdate) IN (0, 6) AS is_weekend
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate IS NOT NULL
"""

DIM_CUSTOMER_SQL = """
SELECT c.c_custkey AS customer_key, c.c_custkey AS customer_id, c.c_name AS name,
       c.c_mktsegment AS market_segment, n.n_name AS city, r.r_name AS country,
       DATE '2025-01-01' AS start_date, DATE '2025-01-01' AS end_date
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""

DIM_PRODUCT_SQL = """
SELECT p.p_partkey AS movie_key, p.p_partkey AS film_id, p.p_name AS title, p.p_type AS rating,
       p.p_retailprice AS rental_rate, l.n_name AS language, o.n_name AS original_language
FROM part p JOIN nation l ON l.n_nationkey = ((p.p_size % 25) + 25) % 25
LEFT JOIN nation o ON p.p_size % 3 = 0 AND o.n_nationkey = ((p.p_size + 7) % 25 + 25) % 25
"""

DIM_STORE_SQL = """
SELECT s.s_suppkey AS store_key, s.s_suppkey AS store_id, s.s_name AS manager_name,
       n.n_name AS city, r.r_name AS country, DATE '2025-01-01' AS start_date, DATE '2025-01-01' AS end_date
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""

TOP_GROSSING_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title) AS INTEGER) AS rank, title, revenue
FROM (SELECT pt.p_name AS title, CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
      FROM ({_PAYMENTS_SQL}) p JOIN part pt ON p.l_partkey = pt.p_partkey GROUP BY pt.p_name)
ORDER BY rank LIMIT 10
"""

TOP_GROSSING_PLACES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city_id) AS INTEGER) AS rank, city_id, city, revenue
FROM (SELECT n.n_nationkey AS city_id, n.n_name AS city, CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
      FROM ({_PAYMENTS_SQL}) p JOIN customer c ON p.o_custkey = c.c_custkey
      JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_nationkey, n.n_name)
ORDER BY rank LIMIT 10
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT month(o_orderdate) AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_PAYMENTS_SQL}) WHERE o_orderdate IS NOT NULL GROUP BY 1 ORDER BY revenue DESC
"""

REVENUE_BY_PRODUCT_PLACE_MONTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY month, revenue DESC, title, city) AS INTEGER) AS rank,
       title, city, month, revenue
FROM (SELECT pt.p_name AS title, n.n_name AS city, month(p.o_orderdate) AS month,
             CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
      FROM ({_PAYMENTS_SQL}) p JOIN part pt ON p.l_partkey = pt.p_partkey
      JOIN customer c ON p.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
      WHERE p.o_orderdate IS NOT NULL GROUP BY 1, 2, 3)
ORDER BY rank LIMIT 10
"""

ADDRESSES_BY_DISTRICT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, district) AS INTEGER) AS rank, district, addresses
FROM (SELECT n.n_name AS district, count(*) AS addresses
      FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_name)
ORDER BY rank LIMIT 10
"""

# Sales keys are open, so this states every fact column but the key.
RENTAL_STAR_BUILD_ROWS_SQL = f"""
SELECT CAST(strftime(CAST(o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS date_key, o_custkey AS customer_key,
       l_partkey AS movie_key, l_suppkey AS store_key, amount AS sales_amount
FROM ({_PAYMENTS_SQL}) WHERE o_orderdate IS NOT NULL
"""
