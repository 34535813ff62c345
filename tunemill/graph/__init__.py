"""Graph analytics on listening and catalogue data."""
