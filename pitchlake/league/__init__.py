"""The league's JSON feeds: scoreboard, directory, standings and leaders."""
