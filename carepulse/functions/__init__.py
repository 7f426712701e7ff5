"""Column expressions shared by the operators: version order, labels, printed amounts, row numbers."""
