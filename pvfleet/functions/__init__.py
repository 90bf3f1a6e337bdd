"""Column expressions shared by the operators (time arithmetic, parsing, naming)."""
