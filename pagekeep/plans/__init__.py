"""End-to-end batch jobs that publish manifests, archives and tables."""
