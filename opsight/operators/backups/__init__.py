"""Backup inventory operators: listings, retention, restore planning and log replay."""
