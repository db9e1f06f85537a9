"""Structured Streaming jobs that incrementally update tables as entries and files arrive."""
