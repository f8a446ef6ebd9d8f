"""Column expressions and small lookups shared by the reports."""
