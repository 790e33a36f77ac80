"""Structured Streaming jobs: the dimension kept current as import files arrive."""
