"""Auditing of token validation requests from embedded widgets."""
