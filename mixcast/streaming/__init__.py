"""Structured Streaming jobs that keep the clean panel and weekly spend current."""
