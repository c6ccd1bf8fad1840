"""Read-only reports on sessions, feedback, contracts and clients."""
