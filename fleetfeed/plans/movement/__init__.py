"""Analysis of the traffic patterns that synthetic days inherit from their templates."""
