"""Column expressions shared by the operators: symbol grammars and value typing."""
