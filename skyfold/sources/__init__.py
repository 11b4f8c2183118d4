"""Readers and writers: named Parquet tables, delivered flight CSV lines,
plain or gzip text files, adjacency lists, labelled points and delimited sinks."""
