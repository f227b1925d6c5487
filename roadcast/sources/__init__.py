"""Readers for the project's tables, delivered CSV objects and S3-compatible stores."""
