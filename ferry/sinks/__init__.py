"""Sinks: console, topics, time-bucketed and named files, SequenceFiles,
databases and keyed upsert tables, each safe to replay."""
