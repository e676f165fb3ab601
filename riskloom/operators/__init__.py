"""General-purpose DataFrame operators with no loan-specific logic."""
