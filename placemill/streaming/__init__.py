"""Structured Streaming versions of the batch jobs.

Every ``start_`` function takes a stream, or its path, and an output folder, and returns a
``RunningStream``. By default it processes the available data and stops; with an ``interval`` such
as ``"1 minute"`` it keeps running. The checkpoint is stored inside the output folder, so restarting
with the same folder resumes without losing or duplicating input.

There are two kinds of output. An append-only table is read with ``spark.read.parquet``. A published
table is fully replaced on each micro-batch, and is read with ``VersionedFolder.read``.
"""
