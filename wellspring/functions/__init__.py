"""Column-expression helpers: time, geometry, binary decoding and rule checks."""
