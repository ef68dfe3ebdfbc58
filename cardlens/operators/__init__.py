"""DataFrame-to-DataFrame operators.

Operators over stored transactions accept the table as stored: a replayed
write can leave identical copies of a transaction, so every operator that
counts or lists transactions keeps each ``txn_id`` once. Row filters run
before that de-duplication, on the raw scan, so they reach Parquet and the
de-duplication shuffle only sees matching rows.
"""
