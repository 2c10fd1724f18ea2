"""sluice: Spark-native jobs for log-line streams and keyed JSON records.

The package is organised by role:

* ``sluice.functions`` -- Column expressions (tokenisers, Java string hash,
  JSON encode/decode, epoch-aligned time buckets).
* ``sluice.sources``   -- readers for tables, landing folders, topic archives
  and a retrying custom line source.
* ``sluice.operators`` -- DataFrame -> DataFrame building blocks that work on
  tables and, where the operator allows it, on streaming DataFrames.
* ``sluice.streaming`` -- Structured Streaming jobs with checkpointed state and
  idempotent sinks.
* ``sluice.plans``     -- ready-made reports that read named tables from a
  folder and return a result DataFrame.
"""

__version__ = "0.1.0"
