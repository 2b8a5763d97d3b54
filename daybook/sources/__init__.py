"""Readers and writers of the order-event tables."""
