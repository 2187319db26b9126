"""Column-level helpers: each takes and returns ``Column`` expressions."""
