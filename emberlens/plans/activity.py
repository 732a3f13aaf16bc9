"""When fires burn and when they are contained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.parsing import hhmm_minutes, julian_to_date
from emberlens.sources.archive import records

SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def active_fires_daily(raw: DataFrame) -> DataFrame:
    """Fires burning, found and contained per state and day, for days on which any burns.

    A fire adds one on the day it is found and takes one away on the day after
    its containment; running sums of these changes give the fires that burn.
    So the work follows the number of fires, not the days they last: only a
    state's days are filled in, once for all its fires.
    """
    spans = records(raw, "state", "discovery_date", "cont_date").select(
        "state", julian_to_date("discovery_date").alias("start"), julian_to_date("cont_date").alias("end")).where("start <= end")
    change = lambda day, by, started, contained: F.struct(
        day.alias("day"), F.lit(by).alias("change"), F.lit(started).alias("started"), F.lit(contained).alias("contained"))
    changes = F.array(change(F.col("start"), 1, 1, 0), change(F.col("end"), 0, 0, 1), change(F.date_add("end", 1), -1, 0, 0))
    daily = spans.select("state", F.inline(changes)).groupBy("state", "day").agg(*[F.sum(c).alias(c) for c in ("change", "started", "contained")])
    in_state = Window.partitionBy("state").orderBy("day")
    running = daily.select("state", "day", "started", "contained", F.sum("change").over(in_state).alias("burning"),
                           F.lead("day").over(in_state).alias("next_day")).where("burning > 0")
    # After a state's last change nothing burns, so every row here has a next day.
    days = running.select("state", "burning", "started", "contained", F.col("day").alias("first"),
                          F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"))
    on_first = lambda c: F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).cast("long").alias(c)
    return days.select("state", "day", "burning", on_first("started"), on_first("contained"))


def containment_time_of_day(raw: DataFrame) -> DataFrame:
    """Exact quartiles of the minute of containment per hour of discovery.

    Fires are counted per hour and minute first; running sums of at most 1,440
    counts per hour then show where each share is reached.
    """
    times = records(raw, "discovery_time", "cont_time").select(
        F.floor(hhmm_minutes("discovery_time") / 60).cast("int").alias("discovery_hour"), hhmm_minutes("cont_time").alias("minute"))
    counts = times.dropna().groupBy("discovery_hour", "minute").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("discovery_hour")
    upto = counts.select("*", F.sum("n").over(hour.orderBy("minute")).alias("upto"), F.sum("n").over(hour).alias("fires"))
    reached = [F.min(F.when(F.col("upto") >= F.col("fires") * share, F.col("minute"))).alias(name) for name, share in SHARES.items()]
    return upto.groupBy("discovery_hour").agg(F.max("fires").alias("fires"), F.min("minute").alias("min_minute"), *reached, F.max("minute").alias("max_minute"))
