"""Structured Streaming: sources, runners, replay-safe sinks and keyed state."""
