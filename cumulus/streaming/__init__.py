"""Structured Streaming jobs over the same tables, with checkpointed, restartable sinks."""
