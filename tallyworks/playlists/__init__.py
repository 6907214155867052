"""Flatten raw playlist JSON into album, song and artist tables, and analyse the fetched snapshots."""
