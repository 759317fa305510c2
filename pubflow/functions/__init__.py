"""Column expressions shared by the jobs: years, names, areas, XML text."""
