"""Audits, profiles and anomaly checks of the raw source data."""
