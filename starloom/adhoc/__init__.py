"""Ad hoc queries for exploring the extracts and trying out table changes."""
