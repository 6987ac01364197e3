"""Column-level functions: message codec, features, table constraints and quantiles."""
