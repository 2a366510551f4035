"""Data mart and reports for the cancelled subscribers of a learning platform."""
