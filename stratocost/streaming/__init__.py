"""Structured Streaming ingestion of export files."""
