"""Readers and writers: the enrollment export, the chronic roster, the two
lookups, and the snapshot sinks (headered CSV, month-partitioned archive)."""

from epitally.sources.enrollments import (
    EPISODE_SCHEMA,
    RAW_ENROLLMENT_SCHEMA,
    parse_enrollments,
    read_enrollments,
    read_raw_enrollments,
)
from epitally.sources.lookups import (
    exit_lookup,
    program_lookup,
    read_exit_reasons,
    read_programs,
)
from epitally.sources.roster import ROSTER_SCHEMA, read_chronic_roster
from epitally.sources.tables import table_path

__all__ = [
    "EPISODE_SCHEMA",
    "RAW_ENROLLMENT_SCHEMA",
    "ROSTER_SCHEMA",
    "exit_lookup",
    "parse_enrollments",
    "program_lookup",
    "read_chronic_roster",
    "read_enrollments",
    "read_exit_reasons",
    "read_programs",
    "read_raw_enrollments",
    "table_path",
]
