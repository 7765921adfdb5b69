"""Column expressions shared by the plans: time arithmetic, event predicates and hashing."""
