"""Data quality reports that validate extracts and the change feed against the declared model."""
