"""Readers for the inputs the jobs work on."""
