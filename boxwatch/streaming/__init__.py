"""Tables updated incrementally by Structured Streaming as log entries arrive."""
