"""The end-to-end pipeline: filter, validate, report and repair."""
