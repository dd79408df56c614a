"""Jobs and queries composed from the generic operators: the enrolment
Silver and Gold layers, reports, dashboard datasets and analyses.

Each module has pure DataFrame functions plus `*_job(spark, raw_root)`
entry points that read the raw landing-zone tables under `raw_root`."""
