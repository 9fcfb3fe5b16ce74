"""Structured Streaming versions of the serving, attribution, learning and monitoring jobs.

Each stream reads a folder of files under a declared schema, keeps its progress
in a checkpoint folder, and writes through a sink that tolerates a replayed
micro-batch, so a stop and restart neither loses nor repeats rows.
"""
