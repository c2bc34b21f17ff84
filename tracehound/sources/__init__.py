"""Readers for the raw inputs: input tables, flow CSV uploads and access-log lines."""
