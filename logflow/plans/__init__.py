"""End-to-end batch jobs.

* ``export``: access logs to one CSV file of clicks then visits.
* ``sql_reports``: the ``logs`` SQL table and the click and status reports.
* ``logs``: jobs over log files (rotated logs, one gzip log, the dated archive).
* ``records``: jobs over records another parser already split into fields.
* ``access``: jobs over stored access-log lines.
* ``quarantine``: set aside lines that do not fit the layout, with their origin.
* ``lateness``: lines written after a later request of the same file.
"""
