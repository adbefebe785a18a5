"""Column expressions for raw text, CSV lines, calendar periods and amounts."""
