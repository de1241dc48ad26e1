"""The business jobs, one package per subject.

Every job takes a session and `data_dir`, the folder of input tables, and returns its result as a
DataFrame. A job that changes tables also takes `out_dir`, the warehouse to publish to; without
it, the job makes a trial run. A report also accepts a warehouse as its `data_dir`.
"""
