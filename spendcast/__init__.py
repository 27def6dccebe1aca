"""spendcast: monthly spend propensity on Spark.

Turns a log of retail order lines into point-in-time labels and features per
customer, fits cross-validated models and scores the customers a business
wants scored.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

DEFAULT_MONTH = "2011-12"
DEFAULT_THRESHOLD = 300
DEFAULT_SEED = 42

__all__ = ["DEFAULT_MONTH", "DEFAULT_THRESHOLD", "DEFAULT_SEED"]
