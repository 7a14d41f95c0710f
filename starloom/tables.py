"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema avoids an inference pass over the data and turns
a renamed or retyped column into an error at read time instead of a silent NULL
column further down.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAY_LOG = _schema(
    ("ts", _L), ("userId", _S), ("sessionId", _L), ("itemInSession", _L), ("page", _S),
    ("auth", _S), ("method", _S), ("status", _L), ("level", _S), ("firstName", _S),
    ("lastName", _S), ("gender", _S), ("location", _S), ("registration", _D),
    ("userAgent", _S), ("artist", _S), ("song", _S), ("length", _D), ("source_file", _S))

SONG_CATALOG = _schema(
    ("song_id", _S), ("num_songs", _L), ("title", _S), ("artist_id", _S), ("artist_name", _S),
    ("artist_location", _S), ("artist_latitude", _D), ("artist_longitude", _D),
    ("duration", _D), ("year", _L), ("source_file", _S))

EVENT_LINES = _schema(("source_file", _S), ("line_no", _L), ("line", _S))

ACCESS_LINES = _schema(("source_file", _S), ("line", _S))

FORUM_POSTS = _schema(
    ("post_id", _S), ("kind", _S),
    ("data", _schema(("title", _S), ("author", _S), ("created_utc", _L), ("score", _L),
                     ("num_comments", _L))))

TRIPS = _schema(
    ("trip_id", _L), ("start_time", _NTZ), ("end_time", _NTZ), ("bikeid", _L),
    ("tripduration", T.DecimalType(16, 2)), ("from_station_id", _I), ("from_station_name", _S),
    ("to_station_id", _I), ("to_station_name", _S), ("usertype", _S), ("gender", _S),
    ("birthyear", _I), ("source_file", _S))

STATIONS = _schema(
    ("id", _I), ("name", _S), ("city", _S), ("latitude", T.DecimalType(9, 6)),
    ("longitude", T.DecimalType(9, 6)), ("dpcapacity", _I), ("online_date", _NTZ))

PURCHASES = _schema(
    ("transaction_id", _L), ("customer_name", _S), ("cashier_name", _S), ("year", _I),
    ("albums_purchased", T.ArrayType(_S)))

PURCHASE_AMOUNTS = _schema(("transaction_id", _L), ("amount_spent", _I))

REVIEWS = _schema(
    ("customer_id", _S), ("review_date", T.DateType()), ("review_rating", _I),
    ("review_votes", _I), ("review_helpful_votes", _I), ("product_id", _S),
    ("product_title", _S), ("product_sales_rank", _L), ("product_group", _S),
    ("product_category", _S), ("product_subcategory", _S),
    ("similar_product_ids", T.ArrayType(_S)))

REGION = _schema(("r_regionkey", _I), ("r_name", _S))
NATION = _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))
CUSTOMER = _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                   ("c_mktsegment", _S))
SUPPLIER = _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D))
PART = _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
               ("p_size", _I), ("p_retailprice", _D))
ORDERS = _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                 ("o_totalprice", _D), ("o_orderdate", _NTZ), ("o_orderpriority", _S))
LINEITEM = _schema(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _NTZ))

SCHEMAS: dict[str, T.StructType] = {
    "play_log": PLAY_LOG, "song_catalog": SONG_CATALOG, "event_lines": EVENT_LINES,
    "access_lines": ACCESS_LINES, "forum_posts": FORUM_POSTS, "trips": TRIPS,
    "stations": STATIONS, "purchases": PURCHASES, "purchase_amounts": PURCHASE_AMOUNTS,
    "reviews": REVIEWS, "region": REGION, "nation": NATION, "customer": CUSTOMER,
    "supplier": SUPPLIER, "part": PART, "orders": ORDERS, "lineitem": LINEITEM,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema.

    Every job computes calendar fields (hours, dates, weeks) in UTC, so the
    session time zone is pinned to UTC here, with a warning if it was another.
    """
    zone = spark.conf.get("spark.sql.session.timeZone", None)
    if zone != "UTC":
        log.warning("session time zone %s changed to UTC for calendar fields", zone)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
