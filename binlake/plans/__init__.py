"""End-to-end jobs over a folder of captured tables.

Every job takes ``(spark, folder)`` plus keyword parameters, reads the tables it
needs from ``folder`` and returns a DataFrame. Jobs that write (replicas,
archives, wide tables) write under the session's checkpoint root and return
what they wrote, read back.
"""
