"""Fault-tolerant Structured Streaming consumers that update tables incrementally."""
