"""Structured Streaming jobs that incrementally update versioned tables as rows and files arrive."""
