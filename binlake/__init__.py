"""binlake: change-data-capture processing on Spark.

Turns captured database snapshots and change envelopes into typed changelogs,
replicates many tables from one feed into keyed lake tables with restart-safe
upserts, maintains a parent/detail wide table by joining change streams in
tumbling arrival windows, and co-groups keyed line streams by session.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs in batch and, where the operator allows it,
in Structured Streaming.
"""

__version__ = "0.1.0"
