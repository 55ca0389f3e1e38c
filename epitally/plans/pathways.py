"""How clients move through homelessness: spells, returns, and the flow of the active list.

Days matter here more than rows.  Each job first reduces a client's episodes to one row per
day or month of interest, a partial aggregate that no number of rows per client can swell,
and only then orders a client's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import month_index, month_number, month_start_from_index
from epitally.operators.history import attach_history
from epitally.plans.series import Month, month_list
from epitally.profiles import HOUSED, SINGLE_ADULTS, YOUTH

_OPEN = "9999-12-31"     # stands for "no end yet" while days are compared


def _open_ended() -> Column:
    return F.col("end_date").isNull() | (F.col("end_date") < F.col("start_date"))


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def homeless_spells(classified: DataFrame) -> DataFrame:
    """Each client's unbroken spells: episodes that share a day, directly or through others.

    An episode that has no end, or ends before it starts, is open.  Episodes without a start are
    left out.  A spell is housed when an episode that ends on its last day was an exit to housing.
    """
    until = F.when(_open_ended(), F.lit(_OPEN).cast("date")).otherwise(F.col("end_date"))
    last = F.struct(until.alias("day"), (~_open_ended() & (_flag(F.col("exit_category") == HOUSED) == 1)).alias("housed"))
    by_start = (classified.where(F.col("start_date").isNotNull()).groupBy("client_id", "start_date")
                .agg(F.count("*").alias("episodes"), F.max(last).alias("last")))
    by_client = Window.partitionBy("client_id").orderBy("start_date")
    covered = F.max("last.day").over(by_client.rowsBetween(Window.unboundedPreceding, -1))
    spells = (by_start.withColumn("opens", F.when(F.col("start_date") <= covered, 0).otherwise(1))
              .withColumn("spell", F.sum("opens").over(by_client))
              .groupBy("client_id", "spell")
              .agg(F.min("start_date").alias("spell_start"), F.max("last").alias("last"),
                   F.sum("episodes").alias("episodes")))
    end = F.when(F.col("last.day") < F.lit(_OPEN).cast("date"), F.col("last.day"))
    return spells.select("client_id", "spell_start", end.alias("spell_end"), "episodes",
                         F.datediff(end, "spell_start").alias("days"), F.col("last.housed").alias("housed"))


def returns_by_housing_destination(classified: DataFrame, first: Month, last: Month) -> DataFrame:
    """Per housing reason: exits of the months, and how many were followed by a new episode within 180 and 365 days."""
    exits = (classified.where((F.col("exit_category") == HOUSED)
                              & month_index("end_date").between(month_number(*first), month_number(*last))
                              & ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)))
             .groupBy("client_id", F.unix_date("end_date").alias("day"), "dismissal_reason")
             .agg(F.count("*").alias("exits")))
    starts = (classified.where(F.col("start_date").isNotNull())
              .select("client_id", F.unix_date("start_date").alias("day")).distinct()
              .withColumn("start", F.col("day")))
    later = Window.partitionBy("client_id").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    followed = (exits.unionByName(starts, allowMissingColumns=True)
                .withColumn("gap", F.min("start").over(later) - F.col("day"))
                .where(F.col("exits").isNotNull()))

    def within(days: int) -> Column:
        return F.sum(F.when(F.col("gap") <= days, F.col("exits")).otherwise(0)).alias(f"returned_{days}_days")

    return followed.groupBy("dismissal_reason").agg(F.sum("exits").alias("housed_exits"), within(180), within(365))


def returning_clients_by_gap(classified: DataFrame, first: Month, last: Month) -> DataFrame:
    """Returns to active per month and calendar months since the client's previous exit (null: none).

    An exit on the day of the return counts if that episode began earlier.
    """
    started = month_index("start_date")
    active = _open_ended() | (month_index("end_date") > started)
    candidates = classified.where(started.between(month_number(*first), month_number(*last)) & active)
    returns = (attach_history(classified, candidates).where(F.col("return_date").isNotNull())
               .groupBy("client_id", F.col("return_date").alias("day")).agg(F.count("*").alias("returns")))
    # an episode of a single day is a previous exit only from the next day on
    seen_from = F.when(F.col("start_date") < F.col("end_date"), F.col("end_date")).otherwise(F.date_add("end_date", 1))
    exits = (classified.where(F.col("start_date") <= F.col("end_date"))
             .select("client_id", seen_from.alias("day"), F.col("end_date").alias("exit")).distinct())
    so_far = Window.partitionBy("client_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (returns.unionByName(exits, allowMissingColumns=True)
            .withColumn("previous", F.max("exit").over(so_far))
            .where(F.col("returns").isNotNull())
            .groupBy(F.trunc("day", "month").alias("report_month"),
                     (month_index("day") - month_index("previous")).cast("int").alias("gap_months"))
            .agg(F.sum("returns").alias("returns")))


def active_list_flow(classified: DataFrame, first: Month, last: Month) -> DataFrame:
    """Monthly balance of the people on the active list: who joined, who left, and how.

    A client's episodes become changes of coverage, at most one row per month of the range.
    """
    before, end = month_number(*first) - 1, month_number(*last)
    started, ended = month_index("start_date"), month_index("end_date")
    run_end = F.when(_open_ended(), F.lit(end)).otherwise(F.least(ended - 1, F.lit(end)))
    run_start = F.greatest(started, F.lit(before))
    runs = started.isNotNull() & (run_start <= run_end)

    def event(month: Column, change: int = 0, housed: bool = False, known: Column | None = None) -> Column:
        return F.struct(month.cast("int").alias("_m"), F.lit(change).alias("change"), F.lit(housed).alias("housed"),
                        (F.lit(None) if known is None else known).cast("int").alias("known"))

    events = F.array(F.when(runs, event(run_start, 1)), F.when(runs, event(run_end + 1, -1)),
                     F.when((F.col("exit_category") == HOUSED) & ended.between(before + 1, end), event(ended, housed=True)),
                     event(F.lit(before), known=started))
    by_month = (classified.select("client_id", F.explode(events).alias("e")).where("e is not null")
                .groupBy("client_id", "e._m")
                .agg(F.sum("e.change").alias("change"), F.max("e.housed").alias("housed"), F.min("e.known").alias("known")))
    by_client = Window.partitionBy("client_id").orderBy("_m")
    steps = (by_month.withColumn("on_list", F.sum("change").over(by_client) > 0)
             .withColumn("was_on_list", F.coalesce(F.lag("on_list").over(by_client), F.lit(False)))
             .withColumn("known", F.min("known").over(by_client)))
    joined, left = F.col("on_list") & ~F.col("was_on_list"), ~F.col("on_list") & F.col("was_on_list")
    figures = {"newly_identified": joined & (F.col("known") == F.col("_m")),
               "came_back": joined & (F.col("known") != F.col("_m")),
               "left_housed": left & F.col("housed"), "left_otherwise": left & ~F.col("housed")}
    sums = steps.groupBy("_m").agg(*[F.count_if(c).alias(n) for n, c in figures.items()])
    months = month_list(classified.sparkSession, (before // 12, before % 12 + 1), last)
    net = F.col("newly_identified") + F.col("came_back") - F.col("left_housed") - F.col("left_otherwise")
    # one row per month of the range
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.join(sums, "_m", "left").na.fill(0, list(figures))
            .withColumn("clients_after", F.sum(net).over(running))
            .where(F.col("_m") > before)
            .select("report_month", (F.col("clients_after") - net).alias("clients_before"), *figures, "clients_after"))


def active_households_by_month(episodes: DataFrame, first: Month, last: Month, youth_max_age: int,
                               family_label: str) -> DataFrame:
    """Households on the active list per month and type, by the export's household record code.

    A client without a code on any active row of the month is a household alone.
    """
    started = month_index("start_date")
    lo = F.greatest(started, F.lit(month_number(*first)))
    hi = F.when(_open_ended(), F.lit(month_number(*last))).otherwise(
        F.least(month_index("end_date") - 1, F.lit(month_number(*last))))
    active = (episodes.where(started.isNotNull() & (lo <= hi))
              .groupBy("client_id", F.col("family_enterprise_id").alias("code"), lo.alias("lo"), hi.alias("hi"))
              .agg(F.max("age").alias("age"))
              .select("client_id", "code", "age", F.explode(F.sequence("lo", "hi")).alias("_m")))
    alone = (active.groupBy("_m", "client_id").agg(F.count("code").alias("codes"), F.max("age").alias("oldest"))
             .where("codes = 0").select("_m", F.lit(1).cast("long").alias("size"), "oldest"))
    together = (active.where("code is not null")
                .groupBy("_m", "code", "client_id").agg(F.max("age").alias("age"))
                .groupBy("_m", "code").agg(F.count("*").alias("size"), F.max("age").alias("oldest"))
                .select("_m", "size", "oldest"))
    kind = (F.when(F.col("oldest") > youth_max_age, F.when(F.col("size") > 1, family_label).otherwise(SINGLE_ADULTS))
            .otherwise(YOUTH))
    return (alone.union(together).groupBy("_m", kind.alias("household_type"))
            .agg(F.count("*").alias("households"), F.sum("size").alias("members"))
            .select(month_start_from_index(F.col("_m")).alias("report_month"), "household_type", "households", "members"))
