"""Reports, notices and summaries of findings."""
