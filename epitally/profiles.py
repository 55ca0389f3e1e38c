"""Reporting profiles.

A profile bundles every rule that differs between the four monthly reporting
set-ups: which columns are identifying and must be dropped, which program
lookup and exit-reason lookup apply, how households and chronic status are
decided, what the family label is, and the snapshot grain.  Every job in the
library takes a profile instead of hard-coding one set of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# Household-type rules.
HOUSEHOLD_FROM_PROGRAM = "program"
HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE = "program_youth_override"
HOUSEHOLD_FROM_COMPOSITION = "composition"

# Chronic-status rules.
CHRONIC_PROGRAM_NOT_VETERAN = "program_not_yes"
CHRONIC_PROGRAM_STRICT = "program_exactly_no"
CHRONIC_FROM_CODE = "code"

# Fixed labels used by the rules.
HEAD_OF_HOUSEHOLD = "Self/Head of Household"
CHILD = "Child"
SINGLE_ADULTS = "Single Adults"
YOUTH = "Youth"
HOUSED = "Housed"
INACTIVE = "Inactive"
NO_LONGER_MEETS = "No longer meets population criteria"
EXIT_OUTCOMES = (HOUSED, INACTIVE, NO_LONGER_MEETS)


@dataclass(frozen=True)
class Profile:
    name: str
    drop_columns: tuple[str, ...]
    ruleset: str | None = None
    exit_lookup: str = "v1"
    household_rule: str = HOUSEHOLD_FROM_PROGRAM
    chronic_rule: str = CHRONIC_PROGRAM_NOT_VETERAN
    family_label: str = "Family"
    one_per_client: bool = False
    inflow_scope: str = "active"
    counts_children_and_families: bool = False
    youth_min_age: int = 18
    youth_max_age: int = 24


# Identifying and unused columns removed by each profile before de-duplication.
POOL = Profile(
    name="pool",
    drop_columns=("name", "family_name", "relationship", "gender", "race", "ethnicity"),
    ruleset="pool",
    exit_lookup="v1",
    household_rule=HOUSEHOLD_FROM_PROGRAM,
    chronic_rule=CHRONIC_PROGRAM_NOT_VETERAN,
    family_label="Families",
)

POOL_ALT = Profile(
    name="pool_alt",
    drop_columns=("name",),
    ruleset="pool_alt",
    exit_lookup="v1",
    household_rule=HOUSEHOLD_FROM_PROGRAM,
    chronic_rule=CHRONIC_PROGRAM_STRICT,
    family_label="Family",
    inflow_scope="snapshot",
    counts_children_and_families=True,
)

SHELTER = Profile(
    name="shelter",
    drop_columns=("name", "gender", "race_ethnicity", "dob"),
    ruleset="shelter",
    exit_lookup="v2",
    household_rule=HOUSEHOLD_FROM_PROGRAM_YOUTH_OVERRIDE,
    chronic_rule=CHRONIC_FROM_CODE,
    family_label="Family",
    one_per_client=True,
)

COMPOSITION = Profile(
    name="composition",
    drop_columns=("name", "gender", "race_ethnicity", "dob", "family_enterprise_id"),
    ruleset=None,
    exit_lookup="v2",
    household_rule=HOUSEHOLD_FROM_COMPOSITION,
    chronic_rule=CHRONIC_FROM_CODE,
    family_label="Family",
    one_per_client=True,
)

# Layout used when joining the separate chronic roster to the main export.
ROSTER_MAIN = Profile(
    name="roster_main",
    drop_columns=("name", "family_score", "single_score", "gender", "race", "ethnicity",
                  "site_id", "program_id"),
    ruleset=None,
    exit_lookup="v2",
    household_rule=HOUSEHOLD_FROM_PROGRAM,
    chronic_rule=CHRONIC_FROM_CODE,
)

PROFILES = {p.name: p for p in (POOL, POOL_ALT, SHELTER, COMPOSITION, ROSTER_MAIN)}
REPORTING_PROFILES = ("pool", "pool_alt", "shelter", "composition")


def get_profile(profile: str | Profile) -> Profile:
    """A profile by name (or the profile itself)."""
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; choose one of {sorted(PROFILES)}") from None


def profile_for_ruleset(ruleset: str) -> Profile:
    """The reporting profile whose program lookup is ``ruleset``."""
    for p in PROFILES.values():
        if p.ruleset == ruleset:
            return p
    raise ValueError(f"no profile uses program ruleset {ruleset!r}")


def profile_for_exit_lookup(version: str) -> Profile:
    """The profile whose episodes are checked against exit lookup ``version``."""
    return {"v1": POOL, "v2": SHELTER}[version]
