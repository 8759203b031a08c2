"""Whole jobs: the reporting run and one ready-to-run function per job."""
