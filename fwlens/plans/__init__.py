"""Composed jobs: end-to-end reports, runnable jobs over an archive folder
and incremental table maintenance."""
