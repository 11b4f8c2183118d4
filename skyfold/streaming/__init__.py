"""Structured Streaming jobs over delivered flight files.

The source is a landing folder where each delivered file arrives as a Parquet
file of its text lines (``source_file, line_number, line, loaded_at``); files
are taken oldest first. Progress and aggregation state live in the checkpoint
folder, so a stopped job resumes where it stopped and counts nothing twice.
"""
