"""keyspan: cleaning and correlating keyed event records with Spark.

The package works on topic dumps (key/value records with partition, offset and
timestamp) as batch DataFrames or Structured Streaming DataFrames:

* ``keyspan.sources``   read and validate record topics (Parquet folders, or Kafka
  through Spark's connector); publish folders atomically and idempotently;
  read-committed views; consumer-group offsets.
* ``keyspan.operators`` the time-bounded dedupe rule, the windowed key join,
  re-keying, counts, the sightings ledger and log-position analyses.
* ``keyspan.functions`` column helpers (epoch milliseconds, payload event ids,
  joined values).
* ``keyspan.streaming`` restartable streaming forms of the jobs.
* ``keyspan.plans``     the end-to-end jobs, each taking a folder of tables.
* ``keyspan.session``   cluster settings sized from the input.
"""

from keyspan.operators.dedupe import dedupe, flag_duplicates
from keyspan.operators.join import window_join

__all__ = ["dedupe", "flag_duplicates", "window_join"]
