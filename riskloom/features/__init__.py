"""Credit-risk features: one block per source, and the wide table that joins them."""
