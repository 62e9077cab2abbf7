"""Runnable jobs: each takes a Spark session and a folder of source tables and
returns a DataFrame. They compose the transforms of ``cardledger.plans``.

Jobs that write (staging, publishing, exports, streams) place their files under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""
