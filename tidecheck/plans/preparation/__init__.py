"""Pre-validation steps: the schema catalog, run settings, filtering and cleaning."""
