"""Column expressions shared by the operators: CSV fields, typed parsing, time keys."""
