"""Structured Streaming over delivered records.

Every query reads the delivery table as a file stream with a declared
schema, keeps its progress in a checkpoint and writes to a sink that commits
each micro-batch exactly once (the file sink's metadata log, or an idempotent
``foreachBatch`` write keyed by batch id), so a stopped query restarted from
its checkpoint neither loses nor repeats output.
"""
