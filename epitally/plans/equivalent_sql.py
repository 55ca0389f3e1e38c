"""The jobs' results written as plain SQL (DuckDB dialect).

Each constant computes the same rows as the job of the same name, over the
input tables registered as views named ``enrollments``, ``chronic_roster``,
``programs`` and ``exit_reasons``, with the job's default parameters.  The
test suite runs both and compares them; the SQL states the rules row by row
(windows over whole partitions, a cross join with the month list), which is
fine for a check on small tables but is not how the Spark jobs run.
"""

from __future__ import annotations

import datetime as dt

from epitally.functions.metrics import POPULATIONS, report_columns
from epitally.profiles import PROFILES, Profile, get_profile

RAW_COLUMNS = ["client_id", "name", "program_name", "program_id", "site_id", "start_date", "end_date",
               "dismissal_reason", "veteran_status", "chronic_code", "age", "relationship", "family_name",
               "family_enterprise_id", "gender", "race", "ethnicity", "race_ethnicity", "dob",
               "family_score", "single_score", "updated_at"]
_NON_TEXT = {"client_id", "age", "updated_at"}
_DATE = {"start_date", "end_date"}

_D4, _D2 = "[0-9][0-9][0-9][0-9]", "[0-9][0-9]"


def _parse_date(c: str) -> str:
    layouts = [(f"{_D4}-{_D2}-{_D2}", "%Y-%m-%d"),
               (f"{_D4}-{_D2}-{_D2} {_D2}:{_D2}:{_D2}", "%Y-%m-%d %H:%M:%S"),
               (f"{_D2}/{_D2}/{_D4}", "%m/%d/%Y")]
    parts = [f"CASE WHEN regexp_full_match({c}, '{rx}') THEN try_strptime({c}, '{fmt}') END"
             for rx, fmt in layouts]
    return f"CAST(COALESCE({', '.join(parts)}) AS DATE)"


def _null_tokens(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'N/A', 'NULL') THEN NULL ELSE {c} END"


def _parsed_select() -> str:
    cols = []
    for c in RAW_COLUMNS:
        if c in _DATE:
            cols.append(f"{_parse_date(c)} AS {c}")
        elif c in _NON_TEXT:
            cols.append(c)
        else:
            cols.append(f"{_null_tokens(c)} AS {c}")
    return "SELECT " + ", ".join(cols) + " FROM enrollments"


PARSED = _parsed_select()


def kept_columns(profile: Profile | str) -> list[str]:
    """Export columns the profile keeps after dropping identifiers, in order."""
    drop = set(get_profile(profile).drop_columns)
    return [c for c in RAW_COLUMNS if c not in drop]


def _episodes_cte(profile: Profile) -> str:
    cols = ", ".join(kept_columns(profile))
    return (f"parsed AS ({PARSED}),\n"
            f"episodes AS (SELECT * FROM (SELECT DISTINCT {cols} FROM parsed) WHERE client_id IS NOT NULL)")


def _typed_cte(p: Profile) -> str:
    if p.name == "composition":
        return ("comp AS (SELECT family_name AS _fam, count(DISTINCT client_id) AS household_size, "
                "max(age) AS oldest_age FROM episodes WHERE family_name IS NOT NULL GROUP BY family_name),\n"
                "typed AS (SELECT e.*, coalesce(c.household_size, 0) AS household_size, c.oldest_age, "
                f"CASE WHEN c.oldest_age > {p.youth_max_age} AND coalesce(c.household_size, 0) > 1 "
                f"THEN '{p.family_label}' "
                f"WHEN c.oldest_age > {p.youth_max_age} AND coalesce(c.household_size, 0) = 1 THEN 'Single Adults' "
                "ELSE 'Youth' END AS household_type, NULL::BOOLEAN AS _cp "
                "FROM episodes e LEFT JOIN comp c ON e.family_name = c._fam)")
    lookup = (f"prog AS (SELECT program_name AS _pn, min(household_type) AS _ht, bool_or(chronic_program) AS _cp "
              f"FROM programs WHERE ruleset = '{p.ruleset}' GROUP BY program_name)")
    ht = "p._ht"
    if p.name == "shelter":
        ht = (f"CASE WHEN e.age BETWEEN {p.youth_min_age} AND {p.youth_max_age} "
              "AND e.relationship = 'Self/Head of Household' THEN 'Youth' ELSE p._ht END")
    return (f"{lookup},\n"
            f"typed AS (SELECT e.*, {ht} AS household_type, p._cp FROM episodes e "
            "LEFT JOIN prog p ON e.program_name = p._pn)")


def _chronic_expr(p: Profile) -> str:
    if p.chronic_rule == "program_not_yes":
        return "CASE WHEN coalesce(_cp, false) AND veteran_status IS DISTINCT FROM 'Yes' THEN 'Yes' END"
    if p.chronic_rule == "program_exactly_no":
        return "CASE WHEN coalesce(_cp, false) AND veteran_status = 'No' THEN 'Yes' END"
    return "CASE WHEN chronic_code = 'CH' THEN 'Yes' END"


def _classified_cte(p: Profile) -> str:
    return (f"exits AS (SELECT reason AS _reason, min(category) AS exit_category FROM exit_reasons "
            f"WHERE lookup_version = '{p.exit_lookup}' GROUP BY reason),\n"
            f"classified AS (SELECT t.*, {_chronic_expr(p)} AS chronic_status, x.exit_category, "
            "CASE WHEN x.exit_category = 'Housed' THEN t.end_date END AS move_in_date, "
            "CASE WHEN x.exit_category = 'Inactive' THEN t.end_date END AS inactive_date "
            "FROM typed t LEFT JOIN exits x ON t.dismissal_reason = x._reason)")


DERIVED = ["household_type", "client_episodes", "client_household_episodes", "chronic_status", "exit_category",
           "move_in_date", "inactive_date", "first_identified_date", "return_date", "last_move_in_date",
           "last_inactive_date"]


def enriched_columns(profile: Profile | str) -> list[str]:
    """Columns of the profile's enriched episodes, in order."""
    p = get_profile(profile)
    extra = ["household_size", "oldest_age"] if p.name == "composition" else []
    return kept_columns(p) + extra + DERIVED


def enriched_ctes(profile: Profile | str) -> str:
    """``WITH`` clauses ending in ``enriched``: the profile's enriched episodes."""
    p = get_profile(profile)
    hist = ("hist AS (SELECT c.*, "
            "count(*) OVER (PARTITION BY client_id) AS client_episodes, "
            "count(*) OVER (PARTITION BY client_id, household_type) AS client_household_episodes, "
            "min(start_date) OVER (PARTITION BY client_id) AS first_identified_date, "
            "max(move_in_date) OVER (PARTITION BY client_id) AS last_move_in_date, "
            "max(inactive_date) OVER (PARTITION BY client_id) AS last_inactive_date FROM classified c)")
    cols = [("CASE WHEN client_household_episodes > 1 AND start_date <> first_identified_date "
             "THEN start_date END AS return_date") if c == "return_date" else c for c in enriched_columns(p)]
    return ("WITH " + _episodes_cte(p) + ",\n" + _typed_cte(p) + ",\n" + _classified_cte(p) + ",\n" + hist
            + ",\nenriched AS (SELECT " + ", ".join(cols) + " FROM hist)")


def _with(profile, body: str) -> str:
    return enriched_ctes(profile) + "\n" + body


def _month(year: int, month: int) -> tuple[str, str]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return f"DATE '{first}'", f"DATE '{nxt - dt.timedelta(days=1)}'"


def _active(e: str, t: str = "") -> str:
    return (f"({t}start_date <= {e} AND ({t}end_date IS NULL OR {t}end_date < {t}start_date "
            f"OR {t}end_date > {e}))")


def _exited(s: str, e: str, t: str = "") -> str:
    return f"({t}end_date BETWEEN {s} AND {e})"


def _metric_sql(p: Profile, s: str, e: str) -> dict[str, str]:
    a, x = _active(e), _exited(s, e)
    started = f"(start_date BETWEEN {s} AND {e})"
    nlm = f"{x} AND exit_category = 'No longer meets population criteria'"
    pops = {"all": "true", "single_adults": "household_type = 'Single Adults'",
            "veterans": "veteran_status = 'Yes'", "chronic": "chronic_status = 'Yes'",
            "chronic_veterans": "chronic_status = 'Yes' AND veteran_status = 'Yes'",
            "youth": "household_type = 'Youth'", "families": f"household_type = '{p.family_label}'"}
    out = {
        "active_rows": f"count(*) FILTER (WHERE {a})",
        "exited_rows": f"count(*) FILTER (WHERE {x})",
        "criteria_exits": f"count(*) FILTER (WHERE {nlm})",
        "housing_placements": f"count(*) FILTER (WHERE {x} AND exit_category = 'Housed')",
        "moved_to_inactive": f"count(*) FILTER (WHERE {x} AND exit_category = 'Inactive')",
        "inflow_active": f"count(*) FILTER (WHERE {a} AND {started})",
        "inflow_snapshot": f"(count(*) FILTER (WHERE {a} AND {started}) + count(*) FILTER (WHERE {x} AND {started}))",
        "mean_days_to_housing": (f"CAST(avg(end_date - start_date) FILTER (WHERE {x} AND exit_category = 'Housed' "
                                 "AND start_date IS NOT NULL) AS DOUBLE)"),
        "returned_to_active": f"count(*) FILTER (WHERE {a} AND return_date BETWEEN {s} AND {e})",
        "active_children": f"count(*) FILTER (WHERE {a} AND relationship = 'Child')",
        "active_families": (f"count(DISTINCT family_name) FILTER (WHERE {a} "
                            f"AND household_type = '{p.family_label}')"),
    }
    for name, cond in pops.items():
        out[f"nlm_{name}"] = f"count(*) FILTER (WHERE {nlm} AND {cond})"
    return out


def figures_sql(profile: str, names: list[str], year: int = 2024, month: int = 3) -> str:
    """SQL for the named monthly figures of a profile and month."""
    p = get_profile(profile)
    s, e = _month(year, month)
    m = _metric_sql(p, s, e)
    return _with(p, f"SELECT {s} AS report_month, " + ", ".join(f"{m[n]} AS {n}" for n in names)
                 + " FROM enriched")


def report_sql(profile: str, year: int = 2024, month: int = 3) -> str:
    """SQL for a profile's monthly report."""
    return figures_sql(profile, report_columns(get_profile(profile))[1:], year, month)


def _months_cte(first=(2023, 7), last=(2024, 6)) -> str:
    f = dt.date(*first, 1)
    l_ = dt.date(*last, 1)
    return (f"months AS (SELECT CAST(m AS DATE) AS s, CAST(last_day(m) AS DATE) AS e FROM "
            f"generate_series(DATE '{f}', DATE '{l_}', INTERVAL 1 MONTH) AS g(m))")


def series_sql(profile: str = "pool", first=(2023, 7), last=(2024, 6)) -> str:
    """SQL for a profile's report over every month of a range."""
    p = get_profile(profile)
    names = report_columns(p)[1:]
    m = _metric_sql(p, "m.s", "m.e")
    cond = f"{_active('m.e', 'x.')} OR {_exited('m.s', 'm.e', 'x.')}"
    return (enriched_ctes(p) + ",\n" + _months_cte(first, last) + "\n"
            + "SELECT m.s AS report_month, " + ", ".join(f"{m[n]} AS {n}" for n in names)
            + f" FROM months m LEFT JOIN enriched x ON {cond} GROUP BY m.s")


_COHORT_COLS = "client_id, program_name, start_date, end_date, household_type, exit_category, return_date"


def _snapshot_cte(profile: str, s: str, e: str) -> str:
    return (f",\nsnapshot AS (SELECT *, 'active' AS cohort FROM enriched WHERE {_active(e)} "
            f"UNION ALL SELECT *, 'exited' AS cohort FROM enriched WHERE {_exited(s, e)})")


def _earliest_order(columns: list[str]) -> str:
    lead = ["start_date", "cohort", "end_date"]
    rest = sorted(c for c in columns if c not in lead and c != "client_id")
    return ", ".join(f"{c} ASC NULLS LAST" for c in lead + rest)


def snapshot_sql(profile: str, year: int = 2024, month: int = 3) -> str:
    """SQL for a profile's monthly snapshot at its grain."""
    p = get_profile(profile)
    s, e = _month(year, month)
    cols = enriched_columns(p) + ["cohort"]
    base = enriched_ctes(p) + _snapshot_cte(profile, s, e)
    if not p.one_per_client:
        return base + "\nSELECT " + ", ".join(cols) + " FROM snapshot"
    return (base + "\nSELECT " + ", ".join(cols) + " FROM (SELECT *, row_number() OVER (PARTITION BY client_id "
            f"ORDER BY {_earliest_order(cols)}) AS _rank FROM snapshot) WHERE _rank = 1")


def _counts_sql(column: str, profile: str = "pool") -> str:
    return _with(profile, f"SELECT {column}, count(*) AS rows FROM enriched WHERE {column} IS NOT NULL "
                          f"GROUP BY {column} ORDER BY rows DESC, {column} ASC")


def _range_cte(profile: str, first=(2023, 7), last=(2024, 6)) -> str:
    return (enriched_ctes(profile) + ",\n" + _months_cte(first, last)
            + ",\nflags AS (SELECT m.s AS report_month, x.*, " + _active("m.e", "x.") + " AS is_active, "
            + _exited("m.s", "m.e", "x.") + " AS is_exited, (x.start_date BETWEEN m.s AND m.e) AS started "
            + "FROM months m JOIN enriched x ON " + _active("m.e", "x.") + " OR " + _exited("m.s", "m.e", "x.")
            + ")")


def _archive_sql(profile: str = "pool", first=(2023, 7), last=(2024, 6)) -> str:
    p = get_profile(profile)
    cols = enriched_columns(p) + ["cohort"]
    base = (_range_cte(p, first, last)
            + ",\nsnapshot AS (SELECT *, 'active' AS cohort FROM flags WHERE is_active "
            + "UNION ALL SELECT *, 'exited' AS cohort FROM flags WHERE is_exited)")
    if not p.one_per_client:
        return base + "\nSELECT " + ", ".join(cols + ["report_month"]) + " FROM snapshot"
    return (base + "\nSELECT " + ", ".join(cols + ["report_month"]) + " FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY client_id, report_month ORDER BY {_earliest_order(cols)}) AS _rank FROM snapshot) "
            "WHERE _rank = 1")


def _episodes_only(profile: str, body: str) -> str:
    return "WITH " + _episodes_cte(get_profile(profile)) + "\n" + body


def _typed_only(profile: str, body: str) -> str:
    p = get_profile(profile)
    return "WITH " + _episodes_cte(p) + ",\n" + _typed_cte(p) + "\n" + body


_ROSTER_CLEAN = ("clean AS (SELECT DISTINCT client_id, 'Yes' AS chronic_alt FROM chronic_roster "
                 "WHERE chronic_code = 'CH' AND client_id IS NOT NULL)")


def _roster(body: str) -> str:
    return ("WITH " + _episodes_cte(PROFILES["roster_main"]) + ",\n" + _ROSTER_CLEAN
            + ",\nflagged AS (SELECT e.*, c.chronic_alt FROM episodes e LEFT JOIN clean c "
            "ON e.client_id = c.client_id)\n" + body)


def _validate_sql(ruleset: str = "pool") -> str:
    rescue = ""
    if ruleset == "shelter":
        rescue = " AND NOT coalesce(age BETWEEN 18 AND 24 AND relationship = 'Self/Head of Household', false)"
    return (f"WITH parsed AS ({PARSED}),\n"
            f"listed AS (SELECT DISTINCT program_name AS _pn FROM programs WHERE ruleset = '{ruleset}'),\n"
            "flags AS (SELECT p.*, l._pn IS NOT NULL AS is_listed FROM parsed p LEFT JOIN listed l "
            "ON p.program_name = l._pn)\n"
            "SELECT client_id, program_name, start_date, end_date, 'null_client_id' AS problem FROM flags "
            "WHERE client_id IS NULL\n"
            "UNION ALL SELECT client_id, program_name, start_date, end_date, 'unknown_program' FROM flags "
            f"WHERE NOT is_listed{rescue}\n"
            "UNION ALL SELECT client_id, program_name, start_date, end_date, 'null_start' FROM flags "
            "WHERE start_date IS NULL\n"
            "UNION ALL SELECT client_id, program_name, start_date, end_date, 'end_before_start' FROM flags "
            "WHERE end_date < start_date")


READ_ENROLLMENTS_SQL = PARSED
READ_CHRONIC_ROSTER_SQL = "SELECT client_id, chronic_code FROM chronic_roster"
CLEAN_CHRONIC_ROSTER_SQL = "WITH " + _ROSTER_CLEAN + "\nSELECT client_id, chronic_alt FROM clean"
DROP_IDENTIFIERS_SQL = f"WITH parsed AS ({PARSED})\nSELECT {', '.join(kept_columns('pool'))} FROM parsed"
DEDUPE_ENROLLMENTS_SQL = _episodes_only("pool", "SELECT * FROM episodes")
DUPLICATE_RECORD_REPORT_SQL = (
    f"WITH parsed AS ({PARSED})\nSELECT client_id, start_date, program_name, dismissal_reason, copies FROM "
    f"(SELECT {', '.join(kept_columns('pool'))}, count(*) AS copies FROM parsed "
    f"GROUP BY ALL) WHERE copies > 1")
HOUSEHOLD_TYPE_BY_PROGRAM_SQL = _typed_only(
    "pool", "SELECT client_id, program_name, start_date, end_date, household_type FROM typed")
SHELTER_HOUSEHOLD_TYPES_SQL = _typed_only(
    "shelter", "SELECT client_id, program_name, age, relationship, start_date, household_type FROM typed")
HOUSEHOLD_COMPOSITION_SQL = _episodes_only(
    "composition", "SELECT family_name, count(DISTINCT client_id) AS household_size, max(age) AS oldest_age "
                   "FROM episodes WHERE family_name IS NOT NULL GROUP BY family_name")
COMPOSITION_HOUSEHOLD_TYPES_SQL = _typed_only(
    "composition", "SELECT client_id, family_name, age, household_size, oldest_age, household_type FROM typed")
CHRONIC_STATUS_POOL_SQL = _typed_only(
    "pool", f"SELECT client_id, program_name, veteran_status, start_date, {_chronic_expr(PROFILES['pool'])} "
            "AS chronic_status FROM typed")
CHRONIC_STATUS_STRICT_SQL = _typed_only(
    "pool_alt", f"SELECT client_id, program_name, veteran_status, start_date, "
                f"{_chronic_expr(PROFILES['pool_alt'])} AS chronic_status FROM typed")
CHRONIC_STATUS_FROM_CODE_SQL = _episodes_only(
    "shelter", "SELECT client_id, chronic_code, start_date, CASE WHEN chronic_code = 'CH' THEN 'Yes' END "
               "AS chronic_status FROM episodes")
EXIT_CATEGORIES_SQL = _with("pool", "SELECT client_id, start_date, end_date, dismissal_reason, exit_category, "
                                    "move_in_date, inactive_date FROM enriched")
CHRONIC_ROSTER_FLAGS_SQL = _roster(
    "SELECT client_id, program_name, start_date, end_date, chronic_code, chronic_alt FROM flagged")
ROSTERED_CLIENT_EPISODES_SQL = _roster(
    "SELECT client_id, program_name, start_date, end_date, dismissal_reason FROM flagged "
    "WHERE chronic_alt IS NOT NULL")
CHRONIC_CODE_VS_ROSTER_SQL = _roster(
    "SELECT chronic_code, chronic_alt, count(*) AS episodes FROM flagged GROUP BY chronic_code, chronic_alt")
POOL_EPISODE_HISTORY_SQL = _with("pool", "SELECT * FROM enriched")
POOL_ALT_EPISODE_HISTORY_SQL = _with("pool_alt", "SELECT * FROM enriched")
SHELTER_EPISODE_HISTORY_SQL = _with("shelter", "SELECT * FROM enriched")
COMPOSITION_EPISODE_HISTORY_SQL = _with("composition", "SELECT * FROM enriched")
CLIENT_EPISODE_COUNTS_SQL = _episodes_only(
    "pool", "SELECT client_id, count(*) AS episodes FROM episodes GROUP BY client_id")
CLIENT_HOUSEHOLD_EPISODE_COUNTS_SQL = _with(
    "pool", "SELECT client_id, household_type, count(*) AS episodes FROM enriched GROUP BY ALL")
FIRST_IDENTIFIED_BY_CLIENT_SQL = _episodes_only(
    "pool", "SELECT client_id, min(start_date) AS first_identified_date FROM episodes GROUP BY client_id")
RETURN_TO_ACTIVE_EPISODES_SQL = _with(
    "pool", "SELECT client_id, household_type, start_date, end_date, first_identified_date, "
            "client_household_episodes, return_date FROM enriched WHERE return_date IS NOT NULL")
MOST_RECENT_OUTCOMES_SQL = _with(
    "pool", "SELECT client_id, max(move_in_date) AS last_move_in_date, max(inactive_date) AS last_inactive_date "
            "FROM enriched GROUP BY client_id")
CLIENT_SUMMARY_SQL = _with(
    "pool", "SELECT client_id, count(*) AS episodes, min(start_date) AS first_identified_date, "
            "max(start_date) AS last_start_date, count(*) FILTER (WHERE end_date IS NULL) AS open_episodes, "
            "count(return_date) AS returns, count(*) FILTER (WHERE exit_category = 'Housed') AS housed_exits, "
            "count(*) FILTER (WHERE exit_category = 'Inactive') AS inactive_exits, "
            "max(move_in_date) AS last_move_in_date, max(inactive_date) AS last_inactive_date "
            "FROM enriched GROUP BY client_id")
CLIENT_HISTORY_LOOKUP_SQL = _with(
    "pool", "SELECT client_id, program_name, start_date, end_date, household_type, client_household_episodes, "
            "exit_category, first_identified_date, return_date, last_move_in_date FROM enriched "
            "WHERE client_id = (SELECT min(client_id) FROM enriched)")
EPISODES_BY_HOUSEHOLD_TYPE_SQL = _with(
    "composition", "SELECT client_id, family_name, age, start_date, end_date, household_type FROM enriched "
                   "WHERE household_type = 'Youth'")
HOUSEHOLD_TYPE_COUNTS_SQL = _counts_sql("household_type")
EXIT_CATEGORY_COUNTS_SQL = _counts_sql("exit_category")
CHRONIC_STATUS_COUNTS_SQL = _counts_sql("chronic_status")
HOUSEHOLD_COUNTER_DISTRIBUTION_SQL = _counts_sql("client_household_episodes")

_S, _E = _month(2024, 3)
ACTIVE_COHORT_SQL = _with("pool", f"SELECT {_COHORT_COLS} FROM enriched WHERE {_active(_E)}")
EXITED_COHORT_SQL = _with("pool", f"SELECT {_COHORT_COLS} FROM enriched WHERE {_exited(_S, _E)}")
MONTHLY_SNAPSHOT_ROWS_SQL = (enriched_ctes("pool") + _snapshot_cte("pool", _S, _E)
                             + f"\nSELECT {_COHORT_COLS}, cohort FROM snapshot")
EARLIEST_PER_CLIENT_SQL = (f"SELECT {_COHORT_COLS}, cohort FROM ({snapshot_sql('shelter')})")
POOL_MONTHLY_SNAPSHOT_SQL = snapshot_sql("pool")
POOL_ALT_MONTHLY_SNAPSHOT_SQL = snapshot_sql("pool_alt")
SHELTER_MONTHLY_SNAPSHOT_SQL = snapshot_sql("shelter")
COMPOSITION_MONTHLY_SNAPSHOT_SQL = snapshot_sql("composition")
POOL_MONTHLY_REPORT_SQL = report_sql("pool")
POOL_ALT_MONTHLY_REPORT_SQL = report_sql("pool_alt")
SHELTER_MONTHLY_REPORT_SQL = report_sql("shelter")
COMPOSITION_MONTHLY_REPORT_SQL = report_sql("composition")
CRITERIA_EXITS_BY_POPULATION_SQL = (
    "SELECT report_month, population, exits FROM (" + figures_sql("shelter", [f"nlm_{p}" for p in POPULATIONS])
    + ") UNPIVOT (exits FOR population IN (" + ", ".join(f"nlm_{p} AS '{p}'" for p in POPULATIONS) + "))")
ACTIVELY_HOMELESS_SQL = figures_sql("pool", ["active_rows", "criteria_exits"])
HOUSING_PLACEMENTS_SQL = figures_sql("pool", ["housing_placements"])
MOVED_TO_INACTIVE_SQL = figures_sql("pool", ["moved_to_inactive"])
INFLOW_ACTIVE_SQL = figures_sql("pool", ["inflow_active"])
INFLOW_SNAPSHOT_SQL = figures_sql("pool_alt", ["inflow_snapshot"])
MEAN_DAYS_TO_HOUSING_SQL = figures_sql("pool", ["mean_days_to_housing"])
RETURNED_TO_ACTIVE_SQL = figures_sql("pool", ["returned_to_active"])
ACTIVE_CHILDREN_SQL = figures_sql("pool_alt", ["active_children"])
ACTIVE_FAMILIES_SQL = figures_sql("pool_alt", ["active_families"])
MONTHLY_SERIES_REPORT_SQL = series_sql("pool")
MONTHLY_REPORT_BY_HOUSEHOLD_TYPE_SQL = (
    _range_cte("pool") + "\nSELECT report_month, household_type, count(*) FILTER (WHERE is_active) AS active_rows, "
    "count(*) FILTER (WHERE is_active AND started) AS inflow_active, "
    "count(*) FILTER (WHERE is_exited AND exit_category = 'Housed') AS housing_placements, "
    "count(*) FILTER (WHERE is_exited AND exit_category = 'Inactive') AS moved_to_inactive, "
    "count(*) FILTER (WHERE is_exited AND exit_category = 'No longer meets population criteria') "
    "AS criteria_exits FROM flags GROUP BY report_month, household_type")
MONTHLY_CLIENT_STATUS_SQL = (
    _range_cte("pool") + "\nSELECT client_id, report_month, CASE WHEN exited_rows = 0 THEN 'active' "
    "WHEN active_rows = 0 THEN 'exited' ELSE 'both' END AS status, active_rows, exited_rows FROM "
    "(SELECT client_id, report_month, count(*) FILTER (WHERE is_active) AS active_rows, "
    "count(*) FILTER (WHERE is_exited) AS exited_rows FROM flags GROUP BY client_id, report_month)")
SNAPSHOT_RECONCILIATION_SQL = (
    _range_cte("pool") + "\nSELECT m.s AS report_month, count(*) FILTER (WHERE is_active) AS active_rows, "
    "count(*) FILTER (WHERE is_exited) AS exited_rows, count(*) FILTER (WHERE is_active AND is_exited) AS both_rows, "
    "count(*) FILTER (WHERE is_active) + count(*) FILTER (WHERE is_exited) AS snapshot_rows, "
    "count(DISTINCT f.client_id) AS snapshot_clients FROM months m LEFT JOIN flags f ON f.report_month = m.s "
    "GROUP BY m.s")
SNAPSHOT_ARCHIVE_BY_MONTH_SQL = _archive_sql("pool")
EXIT_LOOKUP_CHANGES_SQL = (
    "WITH v1 AS (SELECT reason, min(category) AS cat, count(*) AS n FROM exit_reasons "
    "WHERE lookup_version = 'v1' GROUP BY reason),\n"
    "v2 AS (SELECT reason, min(category) AS cat, count(*) AS n FROM exit_reasons "
    "WHERE lookup_version = 'v2' GROUP BY reason)\n"
    "SELECT coalesce(v1.reason, v2.reason) AS reason, v1.cat AS v1_category, v2.cat AS v2_category, "
    "coalesce(v2.n, 0) AS v2_listings FROM v1 FULL OUTER JOIN v2 ON v1.reason = v2.reason "
    "WHERE v1.cat IS DISTINCT FROM v2.cat OR coalesce(v1.n, 0) > 1 OR coalesce(v2.n, 0) > 1")
UNMAPPED_EXIT_REASONS_SQL = _episodes_only(
    "pool", "SELECT e.program_name, e.dismissal_reason, x.cat AS mapped_to, count(*) AS rows FROM episodes e "
    "LEFT JOIN (SELECT reason, min(category) AS cat FROM exit_reasons WHERE lookup_version = 'v1' "
    "GROUP BY reason) x ON e.dismissal_reason = x.reason WHERE e.dismissal_reason IS NOT NULL AND "
    "(x.cat IS NULL OR x.cat NOT IN ('Housed', 'Inactive', 'No longer meets population criteria')) "
    "GROUP BY e.program_name, e.dismissal_reason, x.cat")
UNMAPPED_PROGRAMS_SQL = _episodes_only(
    "pool", "SELECT program_name, count(*) AS rows, count(DISTINCT client_id) AS clients FROM episodes "
            "WHERE program_name IS NULL OR program_name NOT IN (SELECT program_name FROM programs "
            "WHERE ruleset = 'pool') GROUP BY program_name")
VALIDATE_ENROLLMENTS_SQL = _validate_sql("pool")
UNPARSED_DATE_TEXT_SQL = (
    f"WITH parsed AS (SELECT start_date AS raw_start, end_date AS raw_end, {_parse_date('start_date')} AS s, "
    f"{_parse_date('end_date')} AS e FROM enrollments)\n"
    "SELECT 'start_date' AS column, raw_start AS raw_text, count(*) AS rows FROM parsed "
    "WHERE raw_start IS NOT NULL AND s IS NULL GROUP BY raw_start\n"
    "UNION ALL SELECT 'end_date', raw_end, count(*) FROM parsed WHERE raw_end IS NOT NULL AND e IS NULL "
    "GROUP BY raw_end")
STREAMING_ENROLLMENT_INGEST_SQL = (
    f"SELECT client_id, program_name, start_date, end_date, dismissal_reason, veteran_status, chronic_code, age, "
    f"updated_at FROM ({PARSED})")
STREAMING_DISTINCT_EPISODES_SQL = _episodes_only(
    "pool", "SELECT client_id, program_name, start_date, end_date, dismissal_reason, updated_at FROM episodes")
STREAMING_MONTHLY_REPORT_SQL = MONTHLY_SERIES_REPORT_SQL
YOUTH_HOUSEHOLD_SIZE_COUNTS_SQL = _with(
    "composition", "SELECT household_size, count(*) AS rows FROM enriched WHERE household_type = 'Youth' "
                   "AND household_size IS NOT NULL GROUP BY household_size ORDER BY rows DESC, household_size ASC")
ACTIVE_RELATIONSHIP_COUNTS_SQL = _with(
    "pool_alt", f"SELECT relationship, count(*) AS rows FROM enriched WHERE {_active(_E)} "
                "AND relationship IS NOT NULL GROUP BY relationship ORDER BY rows DESC, relationship ASC")
MONTHLY_EXIT_REASONS_SQL = (
    enriched_ctes("pool") + ",\n" + _months_cte() + "\nSELECT m.s AS report_month, x.dismissal_reason, "
    "x.exit_category, count(*) AS exits FROM months m JOIN enriched x ON x.end_date BETWEEN m.s AND m.e "
    "GROUP BY m.s, x.dismissal_reason, x.exit_category")
HOMELESS_SPELLS_SQL = _with("pool", """
, eps AS (SELECT client_id, start_date AS s, exit_category, end_date IS NULL OR end_date < start_date AS open,
    CASE WHEN end_date >= start_date THEN end_date ELSE DATE '9999-12-31' END AS e
  FROM enriched WHERE start_date IS NOT NULL),
heads AS (SELECT DISTINCT client_id, s AS head FROM eps a WHERE NOT EXISTS (
    SELECT 1 FROM eps b WHERE b.client_id = a.client_id AND b.s < a.s AND b.e >= a.s)),
spells AS (SELECT a.client_id, a.s, a.e, a.open, a.exit_category, max(h.head) AS head, a.n
  FROM (SELECT *, row_number() OVER () AS n FROM eps) a JOIN heads h ON h.client_id = a.client_id AND h.head <= a.s
  GROUP BY ALL),
ends AS (SELECT client_id, head, max(e) AS last FROM spells GROUP BY ALL)
SELECT client_id, head AS spell_start, nullif(last, DATE '9999-12-31') AS spell_end, count(*) AS episodes,
  nullif(last, DATE '9999-12-31') - head AS days,
  coalesce(bool_or(e = last AND NOT open AND exit_category = 'Housed'), false) AS housed
FROM spells JOIN ends USING (client_id, head) GROUP BY client_id, head, last""".lstrip("\n"))
RETURNS_BY_HOUSING_DESTINATION_SQL = _with("shelter", """
, housed AS (SELECT a.dismissal_reason, (SELECT min(b.start_date) FROM enriched b
    WHERE b.client_id = a.client_id AND b.start_date > a.end_date) - a.end_date AS gap
  FROM enriched a WHERE exit_category = 'Housed' AND end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
    AND (start_date IS NULL OR end_date >= start_date))
SELECT dismissal_reason, count(*) AS housed_exits, count(*) FILTER (WHERE gap <= 180) AS returned_180_days,
  count(*) FILTER (WHERE gap <= 365) AS returned_365_days FROM housed GROUP BY dismissal_reason""".lstrip("\n"))
RETURNING_CLIENTS_BY_GAP_SQL = _range_cte("pool") + """
, returned AS (SELECT report_month, return_date AS r, (SELECT max(b.end_date) FROM enriched b
    WHERE b.client_id = a.client_id AND b.start_date < a.return_date AND b.end_date >= b.start_date
      AND b.end_date <= a.return_date) AS previous
  FROM flags a WHERE is_active AND started AND return_date IS NOT NULL)
SELECT report_month, (year(r) - year(previous)) * 12 + month(r) - month(previous) AS gap_months, count(*) AS returns
FROM returned GROUP BY ALL"""
ACTIVE_LIST_FLOW_SQL = (
    enriched_ctes("pool") + ",\n" + _months_cte() + f""",
people AS (SELECT m.s, x.client_id, coalesce(bool_or({_active('(m.s - 1)', 'x.')}), false) AS was_on_list,
    coalesce(bool_or({_active('m.e', 'x.')}), false) AS on_list, min(x.first_identified_date) >= m.s AS is_new,
    coalesce(bool_or({_exited('m.s', 'm.e', 'x.')} AND x.exit_category = 'Housed'), false) AS housed
  FROM months m CROSS JOIN enriched x GROUP BY m.s, x.client_id)
SELECT s AS report_month, count(*) FILTER (WHERE was_on_list) AS clients_before,
  count(*) FILTER (WHERE on_list AND NOT was_on_list AND is_new) AS newly_identified,
  count(*) FILTER (WHERE on_list AND NOT was_on_list AND NOT is_new) AS came_back,
  count(*) FILTER (WHERE was_on_list AND NOT on_list AND housed) AS left_housed,
  count(*) FILTER (WHERE was_on_list AND NOT on_list AND NOT housed) AS left_otherwise,
  count(*) FILTER (WHERE on_list) AS clients_after
FROM people GROUP BY s""")
ACTIVE_HOUSEHOLDS_BY_MONTH_SQL = _range_cte("shelter") + """
, coded AS (SELECT report_month, client_id, age, family_enterprise_id AS code,
    count(family_enterprise_id) OVER (PARTITION BY report_month, client_id) AS codes FROM flags WHERE is_active),
households AS (SELECT report_month, count(DISTINCT client_id) AS size, max(age) AS oldest FROM coded
  WHERE code IS NOT NULL OR codes = 0 GROUP BY report_month, code, CASE WHEN code IS NULL THEN client_id END)
SELECT report_month, CASE WHEN oldest > 24 AND size > 1 THEN 'Family' WHEN oldest > 24 THEN 'Single Adults'
  ELSE 'Youth' END AS household_type, count(*) AS households, sum(size)::BIGINT AS members FROM households GROUP BY ALL"""
CHRONIC_RULE_COMPARISON_SQL = _episodes_only("pool", """
, listed AS (SELECT program_name, bool_or(chronic_program) AS cp FROM programs
  WHERE ruleset IN ('pool', 'pool_alt') GROUP BY program_name)
SELECT CASE WHEN cp AND veteran_status IS DISTINCT FROM 'Yes' THEN 'Yes' END AS program_rule,
  CASE WHEN cp AND veteran_status = 'No' THEN 'Yes' END AS strict_rule,
  CASE WHEN chronic_code = 'CH' THEN 'Yes' END AS code_rule, count(*) AS episodes
FROM episodes JOIN listed USING (program_name) GROUP BY ALL""".lstrip("\n"))
ROSTER_CHRONIC_SNAPSHOT_SQL = (
    "SELECT * REPLACE (CASE WHEN client_id IN (SELECT client_id FROM chronic_roster WHERE chronic_code = 'CH') "
    f"THEN 'Yes' END AS chronic_status) FROM ({snapshot_sql('composition')})")

TIME_TO_HOUSING_CURVE_SQL = _with("pool", """
, waits AS (SELECT household_type, end_date IS NULL OR end_date < start_date OR end_date > DATE '2024-06-30' AS going,
    CASE WHEN going THEN DATE '2024-06-30' ELSE end_date END - start_date AS days,
    NOT going AND exit_category IS NOT DISTINCT FROM 'Housed' AS housed
  FROM enriched WHERE start_date <= DATE '2024-06-30'),
steps AS (SELECT household_type, days, count(*) FILTER (housed) AS housed FROM waits GROUP BY ALL HAVING count(*) FILTER (housed) > 0),
counted AS (SELECT s.*, (SELECT count(*) FROM waits w WHERE w.days >= s.days
    AND w.household_type IS NOT DISTINCT FROM s.household_type) AS waiting FROM steps s)
SELECT household_type, days::INT AS days, waiting, housed,
  product(1 - housed / waiting) OVER (PARTITION BY household_type ORDER BY days) AS share_waiting FROM counted""".lstrip("\n"))
NIGHTLY_OCCUPANCY_SQL = _episodes_only("shelter", """
, nights AS (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS night),
grid AS (SELECT * FROM (SELECT DISTINCT program_name FROM episodes), nights)
SELECT g.program_name, g.night, count(e.client_id) AS stays, count(DISTINCT e.client_id) AS people
FROM grid g LEFT JOIN episodes e ON e.program_name IS NOT DISTINCT FROM g.program_name AND e.start_date <= g.night
  AND (e.end_date IS NULL OR e.end_date < e.start_date OR e.end_date > g.night) GROUP BY ALL""".lstrip("\n"))
LIST_TRANSFER_ARRIVALS_SQL = _episodes_only("pool", """
, targets AS (SELECT DISTINCT program_name, unnest([CASE WHEN chronic_program THEN 'Moved to chronic/veteran list' END,
    CASE WHEN household_type IN ('Families', 'Family') THEN 'Moved to family list' END,
    CASE WHEN household_type = 'Youth' THEN 'Moved to youth list' END,
    CASE WHEN household_type = 'Single Adults' AND NOT chronic_program THEN 'Moved to single adult list' END]) AS reason
  FROM programs WHERE ruleset IN ('pool', 'pool_alt'))
SELECT client_id, program_name, dismissal_reason, end_date AS left_on,
  (SELECT min(a.start_date) FROM episodes a JOIN targets t ON t.program_name = a.program_name
   WHERE a.client_id = e.client_id AND t.reason = e.dismissal_reason AND (a.start_date >= e.end_date
     OR a.start_date <= e.end_date AND (a.end_date IS NULL OR a.end_date < a.start_date OR a.end_date > e.end_date))) AS arrived_on
FROM episodes e WHERE end_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AND (start_date IS NULL OR end_date >= start_date)
  AND dismissal_reason IN ('Moved to chronic/veteran list', 'Moved to family list', 'Moved to youth list',
                           'Moved to single adult list')""".lstrip("\n"))
HOUSEHOLD_BY_NAME_LIST_SQL = _episodes_only("shelter", """
, flagged AS (SELECT *, start_date <= DATE '2024-03-31' AND (end_date IS NULL OR end_date < start_date
    OR end_date > DATE '2024-03-31') AS on_list FROM episodes),
belongs AS (SELECT DISTINCT household_id, client_id FROM household_members
  WHERE joined_on <= DATE '2024-03-31' AND (left_on IS NULL OR left_on > DATE '2024-03-31')),
people AS (SELECT household_id, client_id, NULL::BIGINT AS single FROM belongs UNION ALL
  SELECT DISTINCT NULL::BIGINT, client_id, client_id FROM episodes WHERE client_id NOT IN (SELECT client_id FROM belongs)),
households AS (SELECT household_id, single AS client_id, count(DISTINCT p.client_id) AS members,
    count(DISTINCT p.client_id) FILTER (on_list) AS active_members,
    count(DISTINCT p.client_id) FILTER (on_list AND relationship = 'Child') AS children, max(age) AS oldest_age,
    min(start_date) FILTER (on_list) AS waiting_since
  FROM people p LEFT JOIN flagged f ON f.client_id = p.client_id GROUP BY household_id, single)
SELECT household_id, client_id, members, active_members, children, oldest_age,
  CASE WHEN oldest_age > 24 AND members > 1 THEN 'Family' WHEN oldest_age > 24 THEN 'Single Adults' ELSE 'Youth' END
    AS household_type, waiting_since FROM households WHERE active_members > 0""".lstrip("\n"))
YEARLY_PERFORMANCE_REPORT_SQL = _with("pool", """
, years AS (SELECT make_date(y, 6, 30) AS year_end, make_date(y - 1, 7, 1) AS year_start FROM (SELECT unnest([2022, 2023, 2024]) AS y)),
nights AS (SELECT year_end, unnest(generate_series(year_start, year_end, INTERVAL 1 DAY))::DATE AS day FROM years),
covered AS (SELECT year_end, client_id, count(DISTINCT day) AS days FROM (SELECT DISTINCT client_id, start_date, end_date FROM enriched) e
  JOIN nights ON start_date <= day AND (end_date IS NULL OR end_date < start_date OR day <= end_date) GROUP BY ALL)
SELECT year_end, (SELECT count(*) FROM covered c WHERE c.year_end = y.year_end) AS people,
  (SELECT avg(days) FROM covered c WHERE c.year_end = y.year_end) AS mean_days,
  (SELECT median(days) FROM covered c WHERE c.year_end = y.year_end) AS median_days,
  (SELECT count(DISTINCT client_id) FROM enriched WHERE first_identified_date BETWEEN year_start AND year_end) AS first_time,
  (SELECT count(DISTINCT client_id) FROM enriched WHERE return_date BETWEEN year_start AND year_end) AS returned,
  (SELECT count(DISTINCT client_id) FROM enriched WHERE exit_category = 'Housed'
    AND end_date BETWEEN year_start AND year_end) AS housed FROM years y""".lstrip("\n"))
