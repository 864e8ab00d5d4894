"""Readers for feeds, landing files and timetable archives, plus the Parquet tables maintained by the jobs."""
