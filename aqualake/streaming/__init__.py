"""Structured Streaming jobs: readings and faults arriving continuously.

Every job reads a folder of Parquet files as a stream, keeps its state in
Spark's checkpointed state store, and writes its sink once per micro-batch
with ``foreachBatch``. Each epoch's output is a new folder committed by a
per-epoch marker (a replayed epoch commits a fresh folder in its place), so a
restart from the checkpoint neither loses nor repeats rows, and no written
file is deleted.
"""
