"""Data profiling to detect quality issues that no validation rule covers."""
