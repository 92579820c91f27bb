"""Test helpers for building small landing directories and comparing results."""
