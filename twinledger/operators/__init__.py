"""DataFrame-to-DataFrame transformations.

The operators share three inputs. A `register` contains account rows and a `ledger` contains balance rows,
both with a `book` column. `balances` is a ledger aggregated to one row per account and date.
"""
