"""Data quality checks for raw files, loads and the processed table. The checks never modify their input."""
