"""Sources: the feed table, the landing folder (as tables or real files)."""
