"""Column-level rules. Every function takes and returns ``Column`` objects."""
