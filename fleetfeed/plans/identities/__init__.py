"""Jobs that generate, apply and validate vehicle identity mappings."""
