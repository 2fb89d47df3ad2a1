"""Structured Streaming jobs over the ratings feed and uploaded files.

Every job keeps its progress and state in a checkpoint folder and writes its
outputs so that a micro-batch replayed after a failure yields the same files:
either Spark's exactly-once file sink, or a ``foreachBatch`` sink whose writes
are keyed by the batch id and overwrite on replay.
"""
