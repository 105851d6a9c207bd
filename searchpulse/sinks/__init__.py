"""Table writes: append, upsert, overwrite, registration and exports."""
