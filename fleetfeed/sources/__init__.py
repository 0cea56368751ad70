"""Archive readers for feed lines (from tables or text files) and job control lists."""
