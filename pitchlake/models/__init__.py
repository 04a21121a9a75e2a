"""Models trained on pitch data and widget launches."""
