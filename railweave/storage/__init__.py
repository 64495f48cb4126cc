"""Storage and atomic writes for intermediate and final results."""
