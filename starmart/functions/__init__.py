"""Column-level functions: text nulling, date and number parsing, money."""
