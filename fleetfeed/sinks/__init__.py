"""Sinks for text output, synthetic days, updatable tables and quarantined records."""
