"""Structured Streaming: the scoring service, live views and stream jobs."""
