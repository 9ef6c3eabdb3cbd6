"""Restartable Structured Streaming forms of the jobs.

Every stream runs with its own checkpoint folder. Jobs whose rule needs the
history of a partition in a form Spark's state store does not offer (the
dedupe that forwards late records, the repeat filter in front of re-keying
and counting) keep it as a small state table written per micro-batch: batch
``n`` reads only what earlier batches committed and publishes its outputs and
its own state under batch id ``n``. A retried batch therefore sees exactly
what the first attempt saw and its outputs are committed once. Joins, running
counts and the watermark-bounded dedupe use Spark's own state store.
"""
