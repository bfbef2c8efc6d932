"""Streaming jobs: readings and uploads processed as they arrive."""
