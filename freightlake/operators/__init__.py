"""Generic DataFrame operators, parameterised by key columns and Column expressions."""
