"""Text and landing directory jobs: word counts, line counts and new file monitoring."""
