"""Retail sales analytics on Spark: validated store tables, a sales fact
table, revenue reports, time-series diagnostics, revenue, churn and product
value models, exports and streaming maintenance of the fact rows.

Jobs live in `spokewise.plans` (functions of a session and a data folder),
reusable operators in `spokewise.operators`, column expressions in
`spokewise.functions`, readers and writers in `spokewise.sources` and the
streaming jobs in `spokewise.streaming`.
"""

__version__ = "0.1.0"
