"""Streaming jobs that process files as they arrive in an archive's line tables.

By default, a job processes all available data, stops and returns its output. Rerunning it with the
same `output` resumes from the checkpoint. If its `Pace` has an interval, it keeps running.

Reports can arrive days late, so no job uses a watermark. State is kept in partitioned tables rather
than in Spark's state store, and each micro-batch reads only the partitions it affects.
"""
