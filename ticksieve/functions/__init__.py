"""Column expressions shared by the operators. Nothing here reads or shuffles data."""
