"""Structured Streaming jobs over the HR event feed and the pay records."""
