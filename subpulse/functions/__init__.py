"""Column expressions shared by the operators: text, time, math and rules."""
