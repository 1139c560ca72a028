"""Access-log analytics on Spark.

Reads plain or gzipped nginx access logs, parses them into DataFrames, finds
the requests of identified mobile subscribers, extracts ad clicks and visits
with UTC times, answers SQL and traffic reports over the parsed logs, and
exports results as CSV in four quoting modes. All per-row work is built-in
Spark expressions; Python only builds the plans.

Packages:

* ``logflow.sources``: text logs (globs, gzip, the dated archive) and tables.
* ``logflow.functions``: column functions (log time, subscriber number, CSV fields).
* ``logflow.operators``: DataFrame steps (parse, identity rules, interactions, reports, CSV).
* ``logflow.sinks``: text folders and single-file delivery.
* ``logflow.plans``: the end-to-end batch jobs.
* ``logflow.streaming``: the same jobs kept current as log files arrive.
* ``logflow.cli``: the jobs from the command line (``python -m logflow``).
"""

__version__ = "0.1.0"
