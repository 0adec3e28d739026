"""DataFrame transformations, organized by domain. None of them reads from a path or the system clock."""
