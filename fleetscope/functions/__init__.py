"""Column expressions shared by the operators: cleaning, exact means, scores and payload parsing."""
