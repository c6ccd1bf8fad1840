"""Models trained on the stored tables and evaluated on held-out rows."""
