"""Long-running Structured Streaming jobs."""
