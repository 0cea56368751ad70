"""Generation of synthetic days and logs from recorded data."""
