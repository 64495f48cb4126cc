"""DataFrame transformations. Each operates on all feeds at once."""
