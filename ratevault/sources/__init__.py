"""Storage I/O: input directories, scratch tables, atomic commits and export targets."""
