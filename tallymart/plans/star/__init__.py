"""Curated star schema: dimensions, the order fact table and the reconciliation view."""
