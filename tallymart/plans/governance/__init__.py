"""Access control and promotion of the warehouse to test and production."""
