"""Models trained on the feeds to repair, select and screen templates."""
