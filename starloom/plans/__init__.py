"""The data pipelines and named questions, one module per subject area. Each
module holds DataFrame-to-DataFrame functions, jobs that run them over a folder
of tables (``<name>_job(spark, root)``) and, where a question has one exact
answer, that answer stated as reference SQL."""
