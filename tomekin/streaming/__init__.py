"""Streaming jobs that incrementally update a table as input arrives.

They take the same ``data`` and ``output`` as the batch jobs. By default, a job processes all available files,
stops, and returns its table. Rerunning it with the same ``output`` reads only the files added since the last run.
With ``Pace(every_seconds=...)`` it keeps running.

No job uses a watermark, because late files are processed like any other. Spark's checkpoint determines the files in
each micro-batch, and each batch ends in idempotent upserts, so a restart neither loses nor duplicates data.
"""
