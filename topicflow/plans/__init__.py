"""Named jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

These are the entry points a data team schedules.  Each reads the stored
tables it needs from `data_dir`, writes whatever the job produces (topic
folders, keyed tables, quarantine folders) under a fresh run folder in the
session's checkpoint root, and returns the job's result as a DataFrame.
"""
