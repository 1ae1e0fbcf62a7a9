"""Batch processing of lending desk requests: checkouts, reservations, returns and payments."""
