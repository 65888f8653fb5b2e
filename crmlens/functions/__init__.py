"""Column-level helpers: flattening nested records, wire formats, fiscal calendar."""
