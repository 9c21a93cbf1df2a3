"""Finished jobs and reports of the trip workload.

Every job takes the Spark session and the folder holding the raw datasets
(plus its own parameters) and returns a DataFrame.  Jobs that write a table
write it under the session's shared folder and return what they wrote, read back.
"""
