"""Payment analyses against plain Python over the same rows."""

from __future__ import annotations

import re

from salescope.operators.payments import first_messages, store_sales_reconciliation
from salescope.sources.tables import read_table


def test_first_messages_keep_earliest(spark, odd):
    pay = read_table(spark, odd, "pos_transactions")
    best = {}
    for r in pay.collect():
        if r.transaction_id not in best or r.received_at < best[r.transaction_id].received_at:
            best[r.transaction_id] = r
    got = {r.transaction_id: r for r in first_messages(pay).collect()}
    assert got == best
