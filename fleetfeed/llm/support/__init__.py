"""Shared utilities for corpus operators: column expressions, arrays, files and task setup."""
