"""Column expressions shared by the operators: event time, tokens and the split hash."""
