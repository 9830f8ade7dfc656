"""Column expressions shared by the jobs. Every helper returns a Column."""
