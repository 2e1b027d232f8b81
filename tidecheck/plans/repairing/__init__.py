"""Apply repairs and publish the repaired data."""
