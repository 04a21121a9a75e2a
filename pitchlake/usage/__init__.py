"""Usage analytics for the site's widgets, computed from the launch event log."""
