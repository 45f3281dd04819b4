"""Batch jobs that read a source, transform it and write the result."""
