"""The queries worked out one record at a time in plain Python, to compare the jobs with."""
