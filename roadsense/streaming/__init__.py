"""Structured Streaming jobs over arriving incident-log files.

Every job reads Parquet files of the incident-log schema from a landing
folder, keeps its progress in a checkpoint folder (so a stop and restart
loses and repeats no row) and writes to tables under an output folder.
``run_available`` processes everything that has arrived and stops.
"""
