"""Job entry points. Each takes a SparkSession and the directory containing the input tables.

Jobs write any output under ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a streaming job with the same ``out_dir`` resumes it from its
checkpoint.

A log line is *valid* if it is a JSON object with a device id ``common.mid`` and a device timestamp
``ts`` in epoch milliseconds. Its date ``dt`` and hour ``hr`` are derived from ``ts`` in the job's
``zone``. *Arrival order* is ``appended_at``, then partition, then offset. Redelivered records are
counted once.
"""
