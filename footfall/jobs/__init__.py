"""Batch jobs that read and write storage, and the CLI for running batch and streaming jobs."""
