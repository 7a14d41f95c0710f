"""starloom: dimensional data work on Spark.

Raw JSON, CSV and log feeds become star schemas and query-ready Parquet
tables; keyed writes, incremental loads and data-quality checks keep them
current; OLAP cubes, clickstream, web-log and text analyses answer questions
over them. Everything runs as Spark DataFrame and SQL jobs.
"""

__version__ = "0.1.0"
