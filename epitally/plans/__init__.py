"""End-to-end jobs composed from the operators: enriched episode history per
profile, monthly reports and snapshots, multi-month series and data-quality
reports."""
