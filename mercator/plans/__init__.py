"""End-to-end jobs: each reads a folder of landed tables and returns one DataFrame."""
