"""Scheduled jobs. Each takes input tables or paths, writes its outputs and is safe to rerun."""
