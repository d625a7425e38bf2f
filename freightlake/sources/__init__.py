"""Reading raw inputs and writing lake, CSV, stage and versioned tables."""
