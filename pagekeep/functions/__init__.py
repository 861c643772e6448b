"""Column expressions for timestamps, URLs, media types and digests. All of them run inside the JVM."""
