"""Runnable jobs.  Each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the exported tables as ``<name>.parquet``.  Jobs that
write (curated tables, models, priors, metrics) write below the session's
shared job folder (see ``tailwag.session.workspace``).
"""
