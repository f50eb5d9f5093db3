"""Reading and writing: input tables, comma-separated exports and stored layers."""
