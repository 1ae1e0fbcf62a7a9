"""Read-only analytical queries over library data. Each function takes tables and returns a DataFrame."""
