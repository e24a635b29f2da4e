"""orderscope: sales analytics on Spark.

Lands a wholesaler's order exports, cleans them into typed tables, publishes a
star schema with a generated calendar, and answers questions about revenue,
order value, product mix, customer retention and churn, sales-force and
territory performance, and delivery service levels.

Every operator is a function from DataFrames to DataFrames built on Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
