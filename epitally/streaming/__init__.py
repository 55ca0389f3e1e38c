"""Structured Streaming jobs over an export that arrives as files.

Every job checkpoints its progress in a folder of its own, so a stopped job
resumes where it left off: file-sink output is committed per micro-batch
(exactly once), and per-batch writes are keyed by batch id so that a replayed
batch replaces its own output instead of adding to it.
"""
