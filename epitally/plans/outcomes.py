"""What becomes of people on the list: time to housing, nights in a program, arrivals after a transfer.

Episodes are first reduced to one row per day of interest, so the rows that later steps order or
compare are bounded by the calendar, not by how many episodes a client or program has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.cohorts import is_active_at
from epitally.functions.dates import month_index, month_number
from epitally.plans.series import Month
from epitally.profiles import HOUSED, SINGLE_ADULTS, YOUTH

FAMILY_TYPES = ("Families", "Family")


def time_to_housing_curve(classified: DataFrame, until: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of the share of episodes still waiting for housing, per household type.

    An episode waits from its start.  A wait that has not ended by ``until``, or ends in anything but
    housing, is broken off: it counts as waiting for as long as it lasted.  One row per number of
    ``days`` after which an episode was housed: ``waiting`` episodes that lasted so long, those
    ``housed`` then, and ``share_waiting`` after that day.
    """
    day = F.lit(until)
    waits = classified.where(F.col("start_date") <= day)
    on_going = is_active_at(day)
    days = F.datediff(F.when(on_going, day).otherwise(F.col("end_date")), "start_date")
    housed = ~on_going & F.coalesce(F.col("exit_category") == HOUSED, F.lit(False))
    by_day = (waits.groupBy("household_type", days.alias("days"))
              .agg(F.count("*").alias("episodes"), F.count_if(housed).alias("housed")))
    of_type = Window.partitionBy("household_type").orderBy("days")
    still = F.sum("episodes").over(of_type.rowsBetween(0, Window.unboundedFollowing))
    share = F.product(1 - F.col("housed") / F.col("waiting")).over(of_type.rowsBetween(Window.unboundedPreceding, 0))
    return (by_day.withColumn("waiting", still).withColumn("share_waiting", share).where("housed > 0")
            .select("household_type", "days", "waiting", "housed", "share_waiting"))


def nightly_occupancy(episodes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Episodes (``stays``) and distinct clients (``people``) in each program on every night of a range.

    An episode is there from its start up to the night before its end.  Arrivals and departures are
    summed per client and day, so a client counts once however many of their episodes overlap.
    """
    start, end = F.col("start_date"), F.col("end_date")
    comes, goes = F.greatest(start, F.lit(first)), F.when(end >= start, end)
    there = (start <= F.lit(last)) & (goes.isNull() | (goes > comes))
    moves = F.array(F.struct(comes.alias("night"), F.lit(1).alias("step")), F.struct(goes.alias("night"), F.lit(-1).alias("step")))
    by_client = (episodes.where(there).select("program_name", "client_id", F.explode(moves).alias("move"))
                 .where(F.col("move.night") <= F.lit(last))
                 .groupBy("program_name", "client_id", F.col("move.night").alias("night"))
                 .agg(F.sum("move.step").alias("stays")))
    level = F.sum("stays").over(Window.partitionBy("program_name", "client_id").orderBy("night"))
    changes = (by_client.withColumn("level", level)
               .select("program_name", "night", "stays",
                       ((F.col("level") > 0).cast("long") - (F.col("level") > F.col("stays")).cast("long")).alias("people")))
    none = F.lit(0).cast("long")
    nights = (episodes.select("program_name").distinct()
              .select("program_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"), none, none))
    of_program = Window.partitionBy("program_name").orderBy("night")
    return (changes.union(nights).groupBy("program_name", "night")
            .agg(F.sum("stays").alias("stays"), F.sum("people").alias("people"))
            .select("program_name", "night", *[F.sum(c).over(of_program).alias(c) for c in ("stays", "people")]))


def transfer_targets(programs: DataFrame, rulesets: tuple[str, ...]) -> DataFrame:
    """Which programs receive the people of each kind of transfer: ``reason`` and ``program_name``."""
    kind, chronic = F.col("household_type"), F.coalesce("chronic_program", F.lit(False))
    reasons: dict[str, Column] = {
        "Moved to chronic/veteran list": chronic,
        "Moved to family list": kind.isin(*FAMILY_TYPES),
        "Moved to youth list": kind == YOUTH,
        "Moved to single adult list": (kind == SINGLE_ADULTS) & ~chronic,
    }
    found = F.array_compact(F.array(*[F.when(is_target, F.lit(reason)) for reason, is_target in reasons.items()]))
    return (programs.where(F.col("ruleset").isin(*rulesets))
            .select(F.explode(found).alias("reason"), "program_name").distinct())


def transfer_arrivals(episodes: DataFrame, targets: DataFrame, first: Month, last: Month) -> DataFrame:
    """Every transfer to another list that ended in the months, and when the client arrived there.

    An arrival is the earliest start of an episode in a target program that starts on or after the
    day of leaving, or is open on that day; null if there is none.
    """
    reasons = targets.select(F.col("reason").alias("dismissal_reason")).distinct()
    transfers = (episodes.where(month_index("end_date").between(month_number(*first), month_number(*last))
                                & ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)))
                 .join(reasons, "dismissal_reason")
                 .select("client_id", "program_name", "dismissal_reason", F.col("end_date").alias("left_on")))
    leaves = transfers.select("client_id", "dismissal_reason", "left_on").distinct()
    far = F.lit(dt.date(9999, 12, 31))
    until = F.when(F.col("end_date") >= F.col("start_date"), F.col("end_date")).otherwise(far)
    stays = (episodes.where("start_date is not null").join(targets, "program_name")
             .groupBy("client_id", F.col("reason").alias("dismissal_reason"), "start_date").agg(F.max(until).alias("until")))
    there = (F.col("start_date") >= F.col("left_on")) | (F.col("until") > F.col("left_on"))
    arrivals = (leaves.join(stays, ["client_id", "dismissal_reason"]).where(there)
                .groupBy("client_id", "dismissal_reason", "left_on").agg(F.min("start_date").alias("arrived_on")))
    return (transfers.join(arrivals, ["client_id", "dismissal_reason", "left_on"], "left")
            .select("client_id", "program_name", "dismissal_reason", "left_on", "arrived_on"))


def yearly_report(enriched: DataFrame, spells: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """People per year from July to June: how many were homeless and for how many days, new, back and housed.

    ``spells`` are the clients' unbroken spells, so a day counts once however many episodes cover it.
    Years are named by the one in which they end; a client counts once per year and figure.
    """
    def year(day: Column) -> Column:
        return F.year(F.add_months(day, 6))

    end = F.coalesce("spell_end", F.make_date(F.lit(last_year), F.lit(6), F.lit(30)))
    from_year, to_year = F.greatest(year(F.col("spell_start")), F.lit(first_year)), F.least(year(end), F.lit(last_year))
    opens, closes = (F.make_date(F.col("year") - back, F.lit(m), F.lit(d)) for back, m, d in ((1, 7, 1), (0, 6, 30)))
    days = (F.datediff(F.least("end", closes), F.greatest("spell_start", opens)) + 1).cast("long")
    homeless = (spells.withColumn("end", end).where(from_year <= to_year)
                .withColumn("year", F.explode(F.sequence(from_year, to_year)))
                .groupBy("year", "client_id").agg(F.sum(days).alias("days"))
                .groupBy("year").agg(F.count("*").alias("people"), F.avg("days").alias("mean_days"),
                                     F.median("days").alias("median_days")))
    events = {"first_time": F.col("first_identified_date"), "returned": F.col("return_date"),
              "housed": F.when(F.col("exit_category") == HOUSED, F.col("end_date"))}
    dated = F.explode(F.array(*[F.struct(F.lit(name).alias("figure"), year(day).alias("year")) for name, day in events.items()]))
    clients = enriched.select("client_id", dated.alias("event")).select("client_id", "event.*").distinct()
    counted = clients.groupBy("year").agg(*[F.count_if(F.col("figure") == name).alias(name) for name in events])
    years = enriched.sparkSession.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return (years.join(homeless, "year", "left").join(counted, "year", "left")
            .select(closes.alias("year_end"), F.coalesce("people", F.lit(0).cast("long")).alias("people"), "mean_days", "median_days",
                    *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in events]))
