"""Runnable jobs: each takes a session and the folder of drop tables and
returns the DataFrame the job produces (nothing is collected)."""
