"""Random small exports: the Spark month-range report equals a brute-force reading of the rules.

Inputs are generated; names, programs and reasons are made up for the test.
"""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import fixtures as fx
from epitally.operators.prepare import profile_episodes
from epitally.plans.enrich import enrich
from epitally.plans.series import monthly_series
from epitally.profiles import POOL
from epitally.sources.enrollments import parse_enrollments

FIRST, LAST = (2023, 2), (2023, 9)
PROGRAMS = [fx.CV, fx.SA, fx.FAM, fx.TAY, "Unlisted Program", None]
REASONS = [r for r, v, _ in fx.EXIT_REASONS if v == "v1"] + ["Unlisted reason", None]


def _date_text(d, layout):
    return {0: d.strftime("%Y-%m-%d"), 1: d.strftime("%Y-%m-%d") + " 10:00:00", 2: d.strftime("%m/%d/%Y")}[layout]


dates = st.dates(min_value=dt.date(2022, 11, 1), max_value=dt.date(2023, 11, 30))
texts = st.one_of(st.tuples(dates, st.integers(0, 2)).map(lambda t: _date_text(*t)),
                  st.sampled_from(["N/A", "", "NULL", "00/00/0000", None]))
rows = st.lists(st.fixed_dictionaries({
    "client_id": st.one_of(st.none(), st.integers(1, 6)),
    "program_name": st.sampled_from(PROGRAMS),
    "veteran_status": st.sampled_from(["Yes", "No", None, "Client refused"]),
    "start_date": texts,
    "end_date": texts,
    "dismissal_reason": st.sampled_from(REASONS),
    "name": st.sampled_from(["a", "b"]),
}), min_size=1, max_size=25)


def _parse(text):
    if text is None:
        return None
    for rx, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(rx, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def brute_force(raw):
    types = {p: t for r, p, _, t, _ in fx.PROGRAMS if r == "pool"}
    chronic_programs = {p for r, p, _, _, c in fx.PROGRAMS if r == "pool" and c}
    exits = {r: c for r, v, c in fx.EXIT_REASONS if v == "v1"}
    eps = set()
    for r in raw:
        eps.add((r["client_id"], r["program_name"], r["veteran_status"], _parse(r["start_date"]),
                 _parse(r["end_date"]), r["dismissal_reason"] if r["dismissal_reason"] not in ("", "N/A", "NULL")
                 else None))
    eps = [e for e in eps if e[0] is not None]
    recs = []
    for cid, prog, vet, s, e, reason in eps:
        recs.append(dict(cid=cid, type=types.get(prog), vet=vet, s=s, e=e, cat=exits.get(reason),
                         chronic="Yes" if prog in chronic_programs and vet != "Yes" else None))
    per_type, first = Counter(), {}
    for r in recs:
        per_type[(r["cid"], r["type"])] += 1
        if r["s"] is not None:
            first[r["cid"]] = min(first.get(r["cid"], r["s"]), r["s"])
    for r in recs:
        ret = per_type[(r["cid"], r["type"])] > 1 and r["s"] is not None and r["s"] != first.get(r["cid"])
        r["ret"] = r["s"] if ret else None
    out = {}
    y, m = FIRST
    while (y, m) <= LAST:
        S = dt.date(y, m, 1)
        E = dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)
        f = defaultdict(int)
        days = []
        for r in recs:
            active = r["s"] is not None and r["s"] <= E and (r["e"] is None or r["e"] < r["s"] or r["e"] > E)
            exited = r["e"] is not None and S <= r["e"] <= E
            started = r["s"] is not None and S <= r["s"] <= E
            f["active_rows"] += active
            f["inflow_active"] += active and started
            f["returned_to_active"] += active and r["ret"] is not None and S <= r["ret"] <= E
            if exited:
                nlm = r["cat"] == "No longer meets population criteria"
                f["criteria_exits"] += nlm
                f["housing_placements"] += r["cat"] == "Housed"
                f["moved_to_inactive"] += r["cat"] == "Inactive"
                if r["cat"] == "Housed" and r["s"] is not None:
                    days.append((r["e"] - r["s"]).days)
                groups = {"all": True, "single_adults": r["type"] == "Single Adults", "veterans": r["vet"] == "Yes",
                          "chronic": r["chronic"] == "Yes", "chronic_veterans": r["chronic"] == "Yes" and r["vet"] == "Yes",
                          "youth": r["type"] == "Youth", "families": r["type"] == "Families"}
                for g, ok in groups.items():
                    f[f"nlm_{g}"] += nlm and ok
        f["mean_days_to_housing"] = sum(days) / len(days) if days else None
        out[S] = dict(f)
        y, m = (y + (m == 12), m % 12 + 1)
    return out


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_series_matches_brute_force(spark, raw):
    full = [{**{"program_id": "X", "site_id": "S"}, **r} for r in raw]
    parsed = parse_enrollments(fx.raw_rows(spark, full))
    en = enrich(profile_episodes(parsed, POOL), fx.programs(spark), fx.exit_reasons(spark), POOL)
    got = {r["report_month"]: r.asDict() for r in monthly_series(en, FIRST, LAST, POOL).collect()}
    want = brute_force(full)
    assert set(got) == set(want)
    for month, figures in want.items():
        for k, v in figures.items():
            if v is None:
                assert got[month][k] is None, (month, k)
            else:
                assert got[month][k] == pytest.approx(v), (month, k, got[month][k], v)
