"""Column expressions shared by the operators: time, text, money and strict JSON."""
