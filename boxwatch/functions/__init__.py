"""Column expressions shared by the operators: time, statistics, text and email."""
