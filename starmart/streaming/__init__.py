"""Structured Streaming versions of staging, fact building and running counts over arrival batches."""
