"""Message scoring shared by batch and stream, and the Structured Streaming jobs."""
