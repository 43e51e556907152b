"""Models trained on the message archive."""
