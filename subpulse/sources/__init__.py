"""Reading the raw exports and landing them as typed raw tables."""
