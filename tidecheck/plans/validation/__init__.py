"""Validate sheets against the schema catalog and the named rules."""
