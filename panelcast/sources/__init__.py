"""Export readers, result writers and the shared folder for intermediate tables."""
