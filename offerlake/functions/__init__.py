"""Column expressions shared by the operators: dates, salaries, maps, text and URLs."""
