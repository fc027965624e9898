"""Idempotent batch jobs for scheduled runs. Each reads from and writes to directories."""
