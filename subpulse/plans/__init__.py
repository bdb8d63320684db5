"""Reports composed from the cleaned tables and customer models."""
