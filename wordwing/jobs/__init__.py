"""Batch jobs that read and write paths, quarantine invalid records and are safe to restart."""
