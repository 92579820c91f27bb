"""Staging layer: cleaning and validation of raw data, and order line generation."""
