"""Readers: numbered text lines, headed CSV, tab-separated reports and JSON-array files."""
