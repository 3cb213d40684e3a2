"""Column expressions: text comparison keys, money and JSON payloads."""
