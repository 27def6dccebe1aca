"""Column builders and month arithmetic shared by every operator."""
