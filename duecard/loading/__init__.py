"""Validates raw lines from branches and loads them into tables that satisfy all declared constraints."""
