"""Small hand-built inputs.  All names, programs and reasons are made up for the tests."""

from __future__ import annotations

from epitally.sources.enrollments import RAW_ENROLLMENT_SCHEMA
from epitally.sources.lookups import EXIT_REASON_SCHEMA, PROGRAM_SCHEMA

COLUMNS = [f.name for f in RAW_ENROLLMENT_SCHEMA.fields]


def raw_rows(spark, rows: list[dict]):
    """Raw export rows: every column present, unspecified cells null."""
    data = [tuple(r.get(c) for c in COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_ENROLLMENT_SCHEMA)


# Program lookup: two pool rule sets and a shelter rule set (invented names).
PROGRAMS = [
    ("pool", "Pool Chronic or Veterans", "P1", "Single Adults", True),
    ("pool", "Pool Singles", "P2", "Single Adults", False),
    ("pool", "Pool Families", "P3", "Families", False),
    ("pool", "Pool Youth", "P4", "Youth", False),
    ("pool_alt", "Pool Chronic - Veterans", "P5", "Single Adults", True),
    ("pool_alt", "Pool Singles", "P2", "Single Adults", False),
    ("pool_alt", "Pool Families", "P3", "Family", False),
    ("pool_alt", "Pool Youth", "P4", "Youth", False),
    ("shelter", "Oak Family Home", "S1", "Family", False),
    ("shelter", "Birch House", "S2", "Family", False),
    ("shelter", "Elm Drop In", "S3", "Single Adults", False),
    ("shelter", "Cedar Shelter", "S4", "Single Adults", False),
]

# Exit lookup: v2 holds all of v1 plus more, one reason listed twice and one odd category.
_V1 = [
    ("Placed in housing", "Housed"), ("Hospital stay", "Housed"), ("Foster care", "Housed"),
    ("No show", "Inactive"), ("Moved away", "Inactive"), ("Left voluntarily", "Inactive"),
    ("Deceased", "No longer meets population criteria"), ("Jailed", "No longer meets population criteria"),
    ("Evicted", "No longer meets population criteria"),
]
_V2_EXTRA = [("Rapid rehousing", "Housed"), ("Evicted", "No longer meets population criteria"),
             ("Bridge referral", "Bridge,Referral")]
EXIT_REASONS = ([(r, "v1", c) for r, c in _V1] + [(r, "v2", c) for r, c in _V1]
                + [(r, "v2", c) for r, c in _V2_EXTRA])


def programs(spark):
    return spark.createDataFrame(PROGRAMS, PROGRAM_SCHEMA)


def exit_reasons(spark):
    return spark.createDataFrame(EXIT_REASONS, EXIT_REASON_SCHEMA)


CV, SA, FAM, TAY = "Pool Chronic or Veterans", "Pool Singles", "Pool Families", "Pool Youth"


def _ep(row, name, cid, prog, vet, start, end, reason):
    return {"name": name, "client_id": cid, "program_name": prog, "veteran_status": vet, "start_date": start,
            "end_date": end, "dismissal_reason": reason, "program_id": "X", "site_id": "S", "_row": row}


# Pool episodes for reporting month 2023-06 (row numbers let the tests name rows).
POOL_EPISODES = [
    _ep(1, "p1", 1, SA, "No", "2023-01-10", None, None),
    _ep(2, "P1", 1, SA, "No", "2023-01-10", None, None),          # alias copy of row 1
    _ep(3, "p2", 2, SA, "No", "2023-03-01", "2023-06-15", "Placed in housing"),
    _ep(4, "p3", 3, CV, None, "2023-02-01", "2023-06-30", "Deceased"),
    _ep(5, "p4", 4, CV, "Yes", "2023-04-01", "2023-06-01", "Jailed"),
    _ep(6, "p5", 5, SA, "No", "2022-05-01", "2022-08-01", "No show"),
    _ep(7, "p5", 5, SA, "No", "2023-06-05", "N/A", None),
    _ep(8, "p6", 6, TAY, "No", "2023-06-02", "2023-06-20", "Moved away"),
    _ep(9, "p7", 7, FAM, "No", "2023-06-25", "2023-06-10", "Hospital stay"),   # ends before it starts
    _ep(10, "p8", 8, SA, "No", "05/01/2023", "2023-06-12", "Rapid rehousing"),
    _ep(11, "p9", 9, SA, "No", "2023-05-20", "2023-07-04 09:30:00", "Foster care"),
    _ep(12, "p10", 10, TAY, "No", "2021-01-01", "2021-03-01", "Left voluntarily"),
    _ep(13, "p10", 10, SA, "No", "2022-01-01", "2022-02-01", "Left voluntarily"),
    _ep(14, "p10", 10, SA, "No", "2023-06-30", "", None),
    _ep(15, "p11", 11, FAM, "No", "2023-07-01", "NULL", None),
    _ep(16, "p12", 12, FAM, "No", "2023-01-05", "2023-06-03", "Evicted"),
    _ep(17, "p12", 12, FAM, "No", "2023-06-18", None, None),
    _ep(18, "p13", None, SA, "No", "2023-06-01", None, None),      # no client id
]

HEAD = "Self/Head of Household"


def _hh(cid, family, rel, age, prog):
    return {"client_id": cid, "family_name": family, "relationship": rel, "age": age, "program_name": prog,
            "start_date": "2023-06-01", "program_id": "X", "site_id": "S", "chronic_code": "Not CH"}


# Household rows: (row, want_shelter, want_size, want_oldest, want_composition, want_rostered)
HOUSEHOLDS = [
    (_hh(21, "A", HEAD, 35, "Oak Family Home"), "Family", 2, 35, "Family", "Yes"),
    (_hh(22, "A", "Child", 6, "Oak Family Home"), "Family", 2, 35, "Family", None),
    (_hh(23, "B", HEAD, 24, "Birch House"), "Youth", 2, 24, "Youth", None),
    (_hh(24, "B", "Child", 2, "Birch House"), "Family", 2, 24, "Youth", None),
    (_hh(25, "C", HEAD, 25, "Elm Drop In"), "Single Adults", 1, 25, "Single Adults", "Yes"),
    (_hh(25, "C", HEAD, 25, "Cedar Shelter"), "Single Adults", 1, 25, "Single Adults", "Yes"),
    (_hh(26, "D", HEAD, 17, "Elm Drop In"), "Single Adults", 1, 17, "Youth", None),
    (_hh(27, "E", HEAD, 18, "Unlisted Program"), "Youth", 1, 18, "Youth", None),
    (_hh(28, None, HEAD, 50, "Elm Drop In"), "Single Adults", 0, None, "Youth", None),
    (_hh(29, "F", HEAD, None, "Elm Drop In"), "Single Adults", 1, None, "Youth", None),
]

ROSTER = [(21, "CH"), (21, "CH"), (21, "Not CH"), (23, "Not CH"), (25, "CH"), (99, "CH"), (26, "ch"), (27, "CH ")]
