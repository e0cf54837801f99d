"""Models trained on authors' comment activity across communities."""
