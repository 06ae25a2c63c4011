"""Jobs and queries: sources, operators and sinks composed into complete runs.

Each module has two layers. ``run_*`` jobs take explicit input and output paths and write
files with the save mode the job needs. Query functions named after what they compute take
``(spark, tables_dir)`` plus parameters with defaults, read the named tables under
``tables_dir``, and return a DataFrame; those that write files place them in a fresh folder
under the session's shared checkpoint folder (see :mod:`ledgerflow.session`).
"""
