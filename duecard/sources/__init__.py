"""Table readers, writers and storage utilities."""
