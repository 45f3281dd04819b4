"""Structured Streaming jobs for change notifications and bulk items."""
