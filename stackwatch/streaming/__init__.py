"""Live views: Structured Streaming jobs that incrementally maintain a stored table."""
