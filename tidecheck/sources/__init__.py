"""Read inputs and store results."""
