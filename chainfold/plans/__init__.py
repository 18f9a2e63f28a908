"""Event sources for views, and view naming, layering and publishing."""
