"""Read-only reports on seed lists, captures, manifests and payloads."""
