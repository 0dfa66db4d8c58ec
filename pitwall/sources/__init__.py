"""Readers for the raw racing lake and writers of its stored datasets."""
