"""Jobs that chain operators and keep the data lake tables up to date."""
