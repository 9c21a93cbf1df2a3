"""Structured Streaming jobs over ride-message topics: decoding, event-time windows,
watermarks, idempotent sinks and checkpointed restarts."""
