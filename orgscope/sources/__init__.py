"""Declared schemas, typed scans, the versioned table store and JDBC transfer."""
