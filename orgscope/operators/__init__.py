"""DataFrame-to-DataFrame building blocks: hierarchy, scope, access, integrity, writes."""
