"""Relational building blocks: latest-fetch selection, as-of join, running form, lap windows."""
