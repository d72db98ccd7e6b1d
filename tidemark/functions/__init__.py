"""Column expressions shared by the jobs: JSON, time, text and map helpers."""
