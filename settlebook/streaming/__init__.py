"""Structured Streaming jobs that update tables between period closes as input files arrive."""
