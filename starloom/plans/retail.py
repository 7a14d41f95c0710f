"""Music-store purchases: normal forms, a denormalized sales table and sales totals.

``purchases`` holds one row per transaction with the list of albums bought;
``purchase_amounts`` one amount row per payment (a transaction can have
none, several, or amounts whose transaction is unknown). Amounts are always
summed per transaction before they meet album rows, so a total never depends on
how many albums a transaction lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.modeling import split_header_detail, to_first_normal_form
from starloom.session import new_run_dir
from starloom.sources.files import write_parquet
from starloom.tables import read_table

HEADER = ["transaction_id", "customer_name", "cashier_name", "year"]


def first_normal_form(purchases: DataFrame) -> DataFrame:
    """One row per album position; an empty or NULL list keeps one row with NULL album."""
    return to_first_normal_form(purchases, "albums_purchased", HEADER, item="album",
                                position="position").select(*HEADER, "position", "album")


def second_normal_form(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(transactions, albums_sold)``: distinct header rows and one child row per album."""
    header, detail = split_header_detail(purchases, ["transaction_id"], HEADER[1:],
                                         "albums_purchased", "album_name", "album_id")
    return header, detail.select("album_id", "transaction_id", "album_name")


def employees_table(purchases: DataFrame) -> DataFrame:
    """Third normal form, first half: one row per distinct cashier name with a unique id.

    Ids are sparse; store the table before :func:`transactions_with_cashier`
    joins to it, so both halves see the same ids.
    """
    return (purchases.where(F.col("cashier_name").isNotNull())
            .select(F.col("cashier_name").alias("employee_name")).distinct()
            .withColumn("employee_id", F.monotonically_increasing_id())
            .select("employee_id", "employee_name"))


def transactions_with_cashier(purchases: DataFrame, employees: DataFrame) -> DataFrame:
    """Third normal form, second half: transactions keep their cashier's employee id."""
    return (purchases.join(employees, F.col("cashier_name") == F.col("employee_name"), "left")
            .select("transaction_id", "customer_name", "year",
                    F.col("employee_id").alias("cashier_id")))


def amount_per_transaction(amounts: DataFrame) -> DataFrame:
    """Every amount row summed per transaction, repeats included."""
    return (amounts.groupBy("transaction_id")
            .agg(F.sum("amount_spent").cast("bigint").alias("amount_spent")))


def denormalized(purchases: DataFrame, amounts: DataFrame) -> DataFrame:
    """First-normal-form rows with the transaction's total amount attached.

    Sum ``amount_spent`` over distinct transactions, not over rows: every album
    row of a transaction carries the same total.
    """
    return (first_normal_form(purchases)
            .join(amount_per_transaction(amounts), "transaction_id", "left")
            .select(*HEADER, "position", "album", "amount_spent"))


def customer_spend_totals(purchases: DataFrame, amounts: DataFrame) -> DataFrame:
    """Total amount spent under each customer name; customers without an amount are left out."""
    return (amount_per_transaction(amounts)
            .join(purchases.select("transaction_id", "customer_name"), "transaction_id", "inner")
            .groupBy("customer_name").agg(F.sum("amount_spent").cast("bigint").alias("total")))


def cashier_sales_totals(purchases: DataFrame, amounts: DataFrame) -> DataFrame:
    """Total amount sold per cashier (NULL cashier as its own group).

    Amounts are first summed per transaction, which keeps the join at one row
    per transaction whatever the number of amount rows.
    """
    return (amount_per_transaction(amounts)
            .join(purchases.select("transaction_id", "cashier_name"), "transaction_id", "inner")
            .groupBy("cashier_name").agg(F.sum("amount_spent").cast("bigint").alias("total")))


def large_purchases(purchases: DataFrame, amounts: DataFrame, above: int = 30) -> DataFrame:
    """Single amount rows above ``above`` with the transaction's customer, cashier and albums."""
    return (amounts.where(F.col("amount_spent") > above)
            .join(purchases, "transaction_id", "inner")
            .select("transaction_id", "customer_name", "cashier_name", "albums_purchased",
                    "amount_spent"))


def transaction_summary(purchases: DataFrame, amounts: DataFrame) -> DataFrame:
    """Distinct albums and total amount per transaction present in both tables.

    Distinct albums are counted inside each row's list (no explode, no
    shuffle); amounts are summed per transaction before the join.
    """
    albums = purchases.select(
        "transaction_id", "customer_name",
        F.coalesce(F.size(F.array_distinct(F.filter("albums_purchased", lambda a: a.isNotNull()))),
                   F.lit(0)).cast("bigint").alias("distinct_albums"))
    return (albums.join(amount_per_transaction(amounts), "transaction_id", "inner")
            .select("transaction_id", "customer_name", "distinct_albums",
                    F.col("amount_spent").alias("total_amount")))


# ---------------------------------------------------------------- jobs over a table folder

def purchases_first_normal_form_job(spark: SparkSession, root: str) -> DataFrame:
    return first_normal_form(read_table(spark, root, "purchases"))


def purchases_second_normal_form_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "purchases_2nf")
    header, detail = second_normal_form(read_table(spark, root, "purchases"))
    write_parquet(header, f"{run}/transactions")
    write_parquet(detail, f"{run}/albums_sold")
    return spark.read.parquet(f"{run}/albums_sold")


def purchases_third_normal_form_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "purchases_3nf")
    purchases = read_table(spark, root, "purchases")
    write_parquet(employees_table(purchases), f"{run}/employees")
    employees = spark.read.parquet(f"{run}/employees")
    write_parquet(transactions_with_cashier(purchases, employees), f"{run}/transactions")
    _, albums_sold = second_normal_form(purchases)
    write_parquet(albums_sold, f"{run}/albums_sold")
    return employees


def purchases_denormalized_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "purchases_denormalized")
    write_parquet(denormalized(read_table(spark, root, "purchases"),
                               read_table(spark, root, "purchase_amounts")), f"{run}/purchases")
    return spark.read.parquet(f"{run}/purchases")


def customer_spend_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_totals(read_table(spark, root, "purchases"),
                                 read_table(spark, root, "purchase_amounts"))


def cashier_sales_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return cashier_sales_totals(read_table(spark, root, "purchases"),
                                read_table(spark, root, "purchase_amounts"))


def large_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return large_purchases(read_table(spark, root, "purchases"),
                           read_table(spark, root, "purchase_amounts"))


def transaction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return transaction_summary(read_table(spark, root, "purchases"),
                               read_table(spark, root, "purchase_amounts"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PURCHASES_FIRST_NORMAL_FORM_SQL = """
SELECT transaction_id, customer_name, cashier_name, year, CAST(pos - 1 AS INTEGER) AS position,
       albums_purchased[pos] AS album
FROM purchases, LATERAL (SELECT unnest(generate_series(1, len(albums_purchased))) AS pos)
WHERE len(albums_purchased) > 0
UNION ALL
SELECT transaction_id, customer_name, cashier_name, year, NULL, NULL
FROM purchases WHERE albums_purchased IS NULL OR len(albums_purchased) = 0
"""

CUSTOMER_SPEND_TOTALS_SQL = """
SELECT p.customer_name, CAST(sum(a.amount_spent) AS BIGINT) AS total
FROM purchase_amounts a JOIN purchases p ON a.transaction_id = p.transaction_id
GROUP BY p.customer_name
"""

CASHIER_SALES_TOTALS_SQL = """
SELECT p.cashier_name, CAST(sum(a.amount_spent) AS BIGINT) AS total
FROM purchase_amounts a JOIN purchases p ON a.transaction_id = p.transaction_id
GROUP BY p.cashier_name
"""

LARGE_PURCHASES_SQL = """
SELECT a.transaction_id, p.customer_name, p.cashier_name, p.albums_purchased, a.amount_spent
FROM purchase_amounts a JOIN purchases p ON a.transaction_id = p.transaction_id
WHERE a.amount_spent > 30
"""

TRANSACTION_SUMMARY_SQL = """
SELECT p.transaction_id, p.customer_name,
       CAST(coalesce(len(list_distinct(list_filter(p.albums_purchased, lambda x: x IS NOT NULL))), 0) AS BIGINT)
           AS distinct_albums,
       CAST(t.total AS BIGINT) AS total_amount
FROM purchases p JOIN (SELECT transaction_id, sum(amount_spent) AS total FROM purchase_amounts
                       GROUP BY transaction_id) t ON p.transaction_id = t.transaction_id
"""

PURCHASES_DENORMALIZED_SQL = f"""
SELECT f.*, CAST(t.total AS BIGINT) AS amount_spent
FROM ({PURCHASES_FIRST_NORMAL_FORM_SQL}) f
LEFT JOIN (SELECT transaction_id, sum(amount_spent) AS total FROM purchase_amounts
           GROUP BY transaction_id) t ON f.transaction_id = t.transaction_id
"""
