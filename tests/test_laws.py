"""Queries whose ids are open or whose output is not fixed, checked by the
laws they must keep: exact round trips, restored rows and unique keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows
from starloom.plans import rental, retail, text
from starloom.tables import read_table


def test_rental_star_fact_and_keys(spark, sf_small, tmp_path):
    names = ["lineitem", "orders", "customer", "part", "supplier", "nation", "region"]
    tables = {n: read_table(spark, sf_small, n) for n in names}
    paths = rental.build_rental_star(tables, str(tmp_path / "star"))
    fact = spark.read.parquet(paths["fact_sales"])
    assert fact.select("sales_key").distinct().count() == fact.count()
    assert_matches_sql(fact.drop("sales_key"), sf_small, rental.RENTAL_STAR_BUILD_ROWS_SQL)
    report = spark.read.parquet(paths["key_checks"]).collect()
    assert len(report) == 4 and all(r.check_name == "foreign_key" for r in report)
    dim_date = spark.read.parquet(paths["dim_date"])
    assert fact.join(dim_date, "date_key", "left_anti").count() == next(
        r.failures for r in report if r.column_name == "date_key")


def test_normal_forms_on_the_purchase_table(spark, sf_small):
    purchases = read_table(spark, sf_small, "purchases")
    first = retail.first_normal_form(purchases)
    header, albums = retail.second_normal_form(purchases)
    albums = albums.cache()
    assert albums.select("album_id").distinct().count() == albums.count()
    joined = (albums.join(header, "transaction_id")
              .select("transaction_id", "customer_name", "cashier_name", "year", "album_name"))
    expected = (first.where(F.col("album").isNotNull())
                .select("transaction_id", "customer_name", "cashier_name", "year", "album"))
    assert_same_rows(joined, [tuple(r) for r in expected.collect()])
    employees = retail.employees_table(purchases).cache()
    assert employees.select("employee_id").distinct().count() == employees.count()
    back = (retail.transactions_with_cashier(purchases, employees)
            .join(employees, F.col("cashier_id") == F.col("employee_id"), "left")
            .select("transaction_id", "employee_name"))
    assert_same_rows(back, [tuple(r) for r in purchases.select("transaction_id", "cashier_name").collect()])


def test_tagger_marks_names_never_seen_in_lower_case(spark):
    # Made-up titles: "Zorvath" is only ever capitalized, "Winter" also occurs as "winter".
    posts = spark.createDataFrame(
        [("p1", ("Winter road to Zorvath",)), ("p2", ("winter glass",)), ("p3", ("  ",)), ("p4", (None,))],
        "post_id string, data struct<title: string>")
    tags = {r.post_id: [(a.result, a.metadata["word"]) for a in r.pos]
            for r in text.annotate_tokens(posts).collect()}
    assert tags["p1"] == [("NN", "Winter"), ("NN", "road"), ("TO", "to"), ("NNP", "Zorvath")]
    assert tags["p3"] == [] and tags["p4"] == []
    counts = {r.word: r.occurrences for r in text.proper_noun_counts(text.annotate_tokens(posts)).collect()}
    assert counts == {"Zorvath": 1}
    direct = {r.word: r.occurrences for r in text.count_proper_nouns(posts).collect()}
    assert direct == counts


def test_tags_describe_words_without_the_punctuation_around_them(spark):
    # Made-up titles.
    posts = spark.createDataFrame(
        [("p1", ("Is it \"Zorvath\"?",)), ("p2", ("Zorvath, 12, ... (glass) Glass!",))],
        "post_id string, data struct<title: string>")
    tags = {a.metadata["word"]: a.result for r in text.annotate_tokens(posts).collect() for a in r.pos}
    assert tags["\"Zorvath\"?"] == tags["Zorvath,"] == "NNP"
    assert (tags["12,"], tags["..."], tags["Glass!"]) == ("CD", "...", "NN")
    counts = {r.word: r.occurrences for r in text.count_proper_nouns(posts).collect()}
    assert counts["Zorvath"] == 2 and "Glass" not in counts


def test_caller_tagger_runs_over_arrow_batches(spark):
    # Made-up titles and a toy tagger: capitalized tokens are NNP, the rest NN.
    posts = spark.createDataFrame([("p1", ("Blue Harbor tonight",)), ("p2", (None,))],
                                  "post_id string, data struct<title: string>")
    out = {r.post_id: [(a.result, a.metadata["word"]) for a in (r.pos or [])]
           for r in text.annotate_with(posts, lambda toks: ["NNP" if t[0].isupper() else "NN"
                                                            for t in toks]).collect()}
    assert out == {"p1": [("NNP", "Blue"), ("NNP", "Harbor"), ("NN", "tonight")], "p2": []}


def test_proper_noun_counts_agree_both_ways(spark, sf_small):
    posts = read_table(spark, sf_small, "forum_posts")
    via_posts = text.proper_noun_counts(text.annotate_tokens(posts))
    assert_same_rows(text.proper_noun_counts_job(spark, sf_small), [tuple(r) for r in via_posts.collect()])
