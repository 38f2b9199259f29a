"""Distributed alternatives to built-in Spark operations that would run in a single task."""
