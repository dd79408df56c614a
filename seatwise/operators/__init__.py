"""Generic DataFrame operators: each takes column names as arguments and
knows nothing about enrolment."""
