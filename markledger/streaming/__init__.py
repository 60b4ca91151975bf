"""Tables maintained by Structured Streaming as marks, declared results and uploads arrive."""
