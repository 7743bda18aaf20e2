"""Structured Streaming: sinks, multi-query runs and the fix monitor."""
