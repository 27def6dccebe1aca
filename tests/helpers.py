"""Builders of small logs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendcast.sources.tables import ORDER_LINES_SCHEMA


def log_frame(spark, rows):
    """rows: (line_id, order_id, product_id, customer_id, 'YYYY-MM-DD HH:MM:SS', quantity, price, total)."""
    out = []
    for line_id, order_id, product, customer, when, qty, price, total in rows:
        ts = dt.datetime.fromisoformat(when) if when else None
        out.append(
            (line_id, order_id, product, None, qty, ts, Decimal(str(price)).quantize(Decimal("0.01")), customer, None,
             Decimal(str(total)).quantize(Decimal("0.01")), ts)
        )
    return spark.createDataFrame(out, ORDER_LINES_SCHEMA)


# A 17-line log covering month edges, months of exactly 300, refund-only
# customers and newcomers (made up for the tests).
GOLDEN = [
    (1, "100", "A", 1, "2009-12-01 08:00:00", 4, 100, 400),
    (2, "101", "A", 2, "2010-08-10 09:00:00", 5, 100, 500),
    (3, "102", "B", 1, "2010-09-15 09:00:00", 7, 50, 350),
    (4, "103", "A", 1, "2010-12-05 09:00:00", 5, 100, 500),
    (5, "103", "POST", 1, "2010-12-05 09:00:00", 1, 20, 20),
    (6, "C104", "A", 2, "2010-12-20 09:00:00", -1, 100, -100),
    (7, "C105", "B", 3, "2011-03-03 09:00:00", -2, 50, -100),
    (8, "106", "B", 2, "2011-09-09 09:00:00", 2, 50, 100),
    (9, "106", "POST", 2, "2011-09-09 09:00:00", 1, 20, 20),
    (10, "107", "B", 1, "2011-10-31 23:59:59", 5, 56, 280),
    (11, "107", "POST", 1, "2011-10-31 23:59:59", 1, 20, 20),
    (12, "108", "A", 4, "2011-11-01 00:00:00", 6, 100, 600),
    (13, "109", "B", 2, "2011-11-15 09:00:00", 3, 50, 150),
    (14, "110", "A", 1, "2011-11-20 09:00:00", 4, 100, 400),
    (15, "111", "A", 1, "2011-12-01 00:00:00", 3, 100, 300),
    (16, "112", "A", 2, "2011-12-02 09:00:00", 4, 100, 400),
    (17, "113", "A", 5, "2011-12-03 09:00:00", 9, 100, 900),
]
