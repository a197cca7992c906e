"""Reusable DataFrame transforms shared by the jobs and reports."""
