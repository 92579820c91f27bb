"""Incremental loads that apply change logs and subsequent extracts to a loaded warehouse."""
