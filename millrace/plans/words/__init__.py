"""Word lists from a text corpus."""
