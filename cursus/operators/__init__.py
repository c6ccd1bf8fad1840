"""General-purpose DataFrame operators that keep work distributed across tasks when keys are skewed."""
