"""DataFrame-to-DataFrame operators, grouped by the study's data families."""
