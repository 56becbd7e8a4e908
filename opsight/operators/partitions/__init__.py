"""Range partition lifecycle: layout, extension, archiving and removal."""
