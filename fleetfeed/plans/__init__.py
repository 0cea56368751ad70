"""Batch jobs.

Each job takes a Spark session and `source`, the root folder of an `Archive`, and returns its result
as a DataFrame. Jobs that write also take an `output` folder; if it is omitted, they do a trial run
into a new folder under `spark.checkpoint.dir`. Where a job can be expressed in plain SQL, the
equivalent query is in `<job>.sql` next to the code, and the tests compare the two results.
"""
