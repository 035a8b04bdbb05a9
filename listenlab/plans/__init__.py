"""End-to-end jobs: each is a DataFrame function plus a runner over a table folder."""
