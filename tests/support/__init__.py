"""Test archive builders, a pure-Python reference model of the feeds, and comparison helpers."""
