"""Column expressions and argument parsers shared by the operators."""
