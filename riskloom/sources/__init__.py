"""Readers for the lender's tables and CSV deliveries, and storage for output tables."""
