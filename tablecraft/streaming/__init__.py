"""Structured Streaming jobs over a landing folder of click-event files, and the serving merge."""
