"""Readers and writers: capture files and headered CSV exports."""
