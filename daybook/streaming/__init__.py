"""Continuous maintenance of the deduplicated events, the detail and the mart."""
