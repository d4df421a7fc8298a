"""Input readers and atomic writers that never leave partial output when interrupted."""
