"""Jobs that load raw lines into tables and export them as text."""
