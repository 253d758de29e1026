"""Readers for the historical export, the envelope stream and the dashboard request log."""
