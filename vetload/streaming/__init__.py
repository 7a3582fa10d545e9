"""Streaming jobs that incrementally update output tables as files arrive.

A job's ``source`` is an inbox: a folder with one subfolder of incoming Parquet files per table. Billing records
can be corrected weeks later, so no job uses a watermark and late data is never dropped.
"""
