"""Table-level queries and batch jobs: each reads the tables under a root folder and composes operators."""
