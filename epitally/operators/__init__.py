"""DataFrame -> DataFrame operators of episode reporting.

Each operator is a pure function on DataFrames built from Spark's own
expressions, so Catalyst can prune, push down and pipeline across them.
"""
