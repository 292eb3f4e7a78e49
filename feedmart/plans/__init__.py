"""Jobs: each composes operators into one plan over the tables of a data folder.

Every job function takes ``(spark, data_dir, ...)`` with keyword parameters
that default to a typical daily run, and returns the job's result DataFrame
without triggering an action.  Functions named ``run_*`` also perform the
job's writes (partition overwrites, ledger updates, exports).
"""
