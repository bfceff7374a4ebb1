"""File-stream jobs that resume from a checkpoint.

Each job reads a folder of arriving files with Structured Streaming, one file per
micro-batch in arrival order, and keeps its progress and state in a checkpoint folder,
so a stopped job restarted on the same checkpoint neither loses nor re-reads a file.
"""
