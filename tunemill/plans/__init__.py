"""Read-only reports over the plays, listeners and songs tables."""
