"""Readers and parsers of the raw inputs."""
