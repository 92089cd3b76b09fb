"""ledgerline: customer-level feature engineering on Spark.

Loan records arrive as flat day-first CSV lines or as nested JSON documents.
The library types and validates them, splits them into a customer table and
a loan table, and turns the loans into one row of model-ready features per
customer: either a fixed customer profile or a feature matrix generated from
caller-chosen transform and aggregation primitives.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
