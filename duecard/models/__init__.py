"""Predictive models trained on the lending history. Training uses aggregations, so it scales like a grouped count."""
