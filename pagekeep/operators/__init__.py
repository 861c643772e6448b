"""Reusable DataFrame transformations shared by jobs and reports."""
