"""Jobs that resolve the official names of taxa and people from authority responses."""
