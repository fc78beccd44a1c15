"""Structured Streaming forms of the live marketplace rules.

Each function takes streaming DataFrames (and static tables where a rule
needs them) and either returns the transformed stream or runs it with a
checkpointed, exactly-once sink. Event time is the time a thing happened
(bid_at, attempted_at, ...); watermarks bound how late a row may arrive.
"""
