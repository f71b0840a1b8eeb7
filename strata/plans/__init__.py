"""Runnable jobs: each reads input tables from a folder and returns its report."""
