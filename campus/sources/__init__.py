"""Reading and writing the registrar's tables."""
