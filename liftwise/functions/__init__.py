"""Column expressions shared by the jobs: cleaning, dates and names."""
