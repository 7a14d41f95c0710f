"""Reusable DataFrame operators: cleaning, keys, joins, aggregation, windows,
keyed writes, normal forms, data quality, layout and user-function hooks."""
