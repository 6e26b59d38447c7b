"""Structured Streaming implementations of extraction, estimate fusion, monitoring and scoring."""
