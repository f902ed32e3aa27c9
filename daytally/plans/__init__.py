"""Job entry points.

Each public job takes ``(spark, tables_dir)``, reads the landed tables it
needs from ``tables_dir`` and returns the result DataFrame.  Jobs that also
write outputs (quarantine tables, CSV files, archives, outboxes) write them
under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back, so the result is not recomputed.
"""
