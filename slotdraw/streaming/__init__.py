"""Structured Streaming jobs.

Each job consists of a class that takes streaming DataFrames from any source (see ``job.StreamJob``) and a
function that runs it to completion over the files in a data folder.
"""
