"""Structured Streaming jobs over delivered rating files.

Delivered files land in a folder as Parquet files of lines (line_id, file,
line_no, received_at, line). Streams read one file per micro-batch, in arrival
order, and keep their progress in a checkpoint folder, so a stopped job resumes
where it left off.
"""
