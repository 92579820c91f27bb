"""Batch jobs and their transformations.

A job is a function ``job(spark, source)`` that reads the landing directory ``source`` and returns a
DataFrame. Jobs that write tables also take ``target``, the warehouse root directory, which defaults
to a new directory under ``spark.checkpoint.dir``.

These jobs reuse the staged tables already in the warehouse and compute any missing ones from the
landing directory, so each job can run independently.
"""
