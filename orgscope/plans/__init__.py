"""Named jobs: each takes (spark, folder) and returns the result DataFrame."""
