"""A small hand-built reconciliation scenario covering every exception code.

All rows are made up for the tests: invented funds, accounts, references and amounts.
"""

from __future__ import annotations

import datetime as dt

D = dt.date
TS = dt.datetime(2025, 1, 1, 9, 0, 0)


EXPECTED = {
    (1001, 5001): "MATCHED",
    (1002, 5002): "MATCHED",
    (1003, None): "UNMATCHED_INTERNAL",
    (None, 5003): "UNMATCHED_EXTERNAL",
    (1004, 5004): "AMOUNT_MISMATCH",
    (1005, 5005): "DATE_MISMATCH",
    (1006, 5006): "CURRENCY_MISMATCH",
    (1007, 5007): "DUPLICATE_INTERNAL",
    (1008, 5007): "DUPLICATE_INTERNAL",
    (1009, None): "UNMATCHED_INTERNAL",
    (None, 5008): "DUPLICATE_EXTERNAL",
    (None, 5009): "DUPLICATE_EXTERNAL",
    (1010, 5010): "MATCHED",
    (1011, 5011): "REFERENCE_MISMATCH",
}
