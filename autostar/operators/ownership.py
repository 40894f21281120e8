"""Who owned a vehicle when: conflicting claims, the owner on a date, and how long vehicles are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.functions.columns import parse_date_lenient
from autostar.operators.keys import join_per_key
from autostar.operators.refresh import REFRESH_DIM_VEHICLE_SQL

DAYS_OF_YEAR = 365


def _records(snapshot: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    """The given columns of both tables, with real dates as dates and other texts in their place as NULL."""
    dates = {"first_seen_date": "first_seen", "last_seen_date": "last_seen"}
    picked = [parse_date_lenient(c).alias(dates[c]) if c in dates else F.col(c) for c in columns]
    return snapshot.select(*picked).unionByName(changes.select(*picked))


def ownership_conflicts(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of households whose records claim the same vehicle for the same days.

    A record claims its VIN from the first to the last day it was seen. Periods of one household that touch are joined
    first. Then claims are compared year by year, so only those near in time meet, and a
    pair's days are summed over the years.
    """
    claims = _records(snapshot, changes, "vin", "household_id", "first_seen_date", "last_seen_date")
    day = lambda c: F.unix_date(c).alias(c)
    claims = claims.where("vin is not null and household_id is not null and first_seen <= last_seen")
    claims = claims.select("vin", "household_id", day("first_seen"), day("last_seen")).distinct()
    # A household's different periods for one vehicle are at most as many as there are pairs of days.
    in_turn = Window.partitionBy("vin", "household_id").orderBy("first_seen", "last_seen")
    earlier = F.max("last_seen").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(earlier.isNull() | (F.col("first_seen") > earlier + 1), 1).otherwise(0)
    numbered = claims.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_turn))
    periods = numbered.groupBy("vin", "household_id", "period").agg(F.min("first_seen").alias("start"), F.max("last_seen").alias("stop"))

    year = lambda c: F.floor(F.col(c) / DAYS_OF_YEAR)
    yearly = periods.select("vin", "household_id", "start", "stop", F.explode(F.sequence(year("start"), year("stop"))).alias("year"))
    start, stop = F.greatest("start", F.col("year") * DAYS_OF_YEAR), F.least("stop", (F.col("year") + 1) * DAYS_OF_YEAR - 1)
    yearly = yearly.select("vin", "year", "household_id", start.alias("start"), stop.alias("stop"))
    a, b = yearly.alias("a"), yearly.alias("b")
    same = (F.col("a.vin") == F.col("b.vin")) & (F.col("a.year") == F.col("b.year")) & (F.col("a.household_id") < F.col("b.household_id"))
    both = a.join(b, same & (F.col("a.start") <= F.col("b.stop")) & (F.col("b.start") <= F.col("a.stop")))
    common = both.select(
        F.col("a.vin").alias("vin"),
        F.col("a.household_id").alias("household_a"),
        F.col("b.household_id").alias("household_b"),
        F.greatest("a.start", "b.start").alias("start"),
        F.least("a.stop", "b.stop").alias("stop"),
    )
    return common.groupBy("vin", "household_a", "household_b").agg(
        F.sum(F.col("stop") - F.col("start") + 1).cast("bigint").alias("overlap_days"),
        F.date_from_unix_date(F.min("start").cast("int")).alias("overlap_from"),
        F.date_from_unix_date(F.max("stop").cast("int")).alias("overlap_to"),
    )


def _plain_vin(vin: str) -> Column:
    return F.upper(F.regexp_replace(vin, r"^\s+|\s+\z", ""))


def owner_on_date(snapshot: DataFrame, changes: DataFrame, enquiries: DataFrame) -> DataFrame:
    """The owner of the enquired vehicle on the enquired day, for every row of ``enquiries`` (enquiry_id, vin, as_of_date).

    VINs match without regard to case and to white space around them. The record first seen last before the day (or on it)
    tells the owner; of several, the one seen longest, then the smallest ids. ``confirmed`` says whether
    the owner was still seen on that day or later. Enquiries without an answer keep NULLs.

    Records are first reduced to one for each vehicle and day, and enquiries to the days asked for. So a vehicle
    has no more rows to sort than there are days, however many records and enquiries name it.
    """
    rows = _records(snapshot, changes, "vin", "persistent_id", "household_id", "first_seen_date", "last_seen_date")
    rows = rows.where("vin is not null and persistent_id is not null and first_seen is not null")
    choice = F.struct(
        F.col("last_seen").isNull().alias("unseen"),
        (-F.unix_date("last_seen")).alias("longest_first"),
        "persistent_id",
        F.col("household_id").isNull().alias("no_household"),
        "household_id",
        "last_seen",
        "first_seen",
    )
    owners = rows.groupBy(_plain_vin("vin").alias("car"), F.col("first_seen").alias("day")).agg(F.min(choice).alias("owner"))
    asked = enquiries.select("enquiry_id", "vin", "as_of_date", _plain_vin("vin").alias("car"), parse_date_lenient("as_of_date").alias("day"))
    days = asked.where("car is not null and day is not null").select("car", "day").distinct()
    both = owners.withColumn("asked", F.lit(False)).unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("car").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = both.withColumn("owner", F.last("owner", ignorenulls=True).over(before)).where("asked and owner is not null")
    answers = answers.select(F.struct("car", "day").alias("question"), "owner")
    found = asked.withColumn("question", F.struct("car", "day")).join(
        answers.withColumnRenamed("question", "answered"), F.col("question").eqNullSafe(F.col("answered")), "left"
    )
    confirmed = F.when(F.col("owner").isNotNull(), F.coalesce(F.col("owner.last_seen") >= F.col("day"), F.lit(False)))
    return found.select(
        "enquiry_id",
        "vin",
        "as_of_date",
        "owner.persistent_id",
        "owner.household_id",
        F.col("owner.first_seen").alias("owned_since"),
        confirmed.alias("confirmed"),
    )


def ownership_survival(snapshot: DataFrame, changes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each manufacturer and number of years, the share of vehicles that households keep longer (Kaplan-Meier).

    A household's spell with a vehicle begins when it is first seen there and ends when the vehicle next turns up first in
    another household. A spell without such an end counts for as long as it was observed. ``vehicles`` gives the
    ``auto_manufacturer_code`` of each ``vin``. ``spells`` is the number of at least that many years.
    """
    rows = _records(snapshot, changes, "vin", "household_id", "first_seen_date", "last_seen_date")
    rows = rows.where("vin is not null and household_id is not null and first_seen is not null")
    spells = rows.groupBy("vin", "household_id").agg(F.min("first_seen").alias("start"), F.max("last_seen").alias("seen"))
    # The days on which some spell with a vehicle starts are few, even for one with many households.
    starts = spells.select("vin", "start").distinct()
    starts = starts.withColumn("stop", F.lead("start").over(Window.partitionBy("vin").orderBy("start")))
    spells = join_per_key(
        spells.select(F.struct("vin", "start").alias("began"), "seen"), starts.select(F.struct("vin", "start").alias("began"), "stop"), "began"
    )
    observed = F.greatest(F.lit(0), F.coalesce(F.datediff("seen", "began.start"), F.lit(0)))
    days = F.coalesce(F.datediff("stop", "began.start"), observed)
    ended = F.col("stop").isNotNull().cast("bigint")
    lengths = spells.select("began.vin", days.alias("days"), ended.alias("ended"))
    lengths = join_per_key(lengths, vehicles.select("vin", "auto_manufacturer_code"), "vin")
    counts = lengths.groupBy("auto_manufacturer_code", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("ended").alias("ended"))

    # Full years join the observed lengths, so that the running figures can be read off there.
    longest = counts.groupBy("auto_manufacturer_code").agg(F.max("days").alias("days")).where(F.col("days") >= DAYS_OF_YEAR)
    years = longest.select("auto_manufacturer_code", F.explode(F.sequence(F.lit(1), F.floor(F.col("days") / DAYS_OF_YEAR).cast("int"))).alias("years"))
    years = years.select("auto_manufacturer_code", (F.col("years") * DAYS_OF_YEAR).alias("days"), F.lit(0).alias("n"), F.lit(0).alias("ended"), "years")
    both = counts.withColumn("years", F.lit(None).cast("int")).unionByName(years)
    both = both.groupBy("auto_manufacturer_code", "days").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"), F.max("years").alias("years"))
    by_length = Window.partitionBy("auto_manufacturer_code").orderBy("days")  # as many rows as there are lengths in days
    both = both.withColumn("spells", F.sum("n").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.when(F.col("ended") > 0, 1 - F.col("ended") / F.col("spells")).otherwise(F.lit(1.0))
    both = both.withColumn("kept_share", F.product(stay).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return both.where("years is not null").select("auto_manufacturer_code", "years", "spells", "kept_share")


_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
_RECORDS = f"""
r AS (
  SELECT vin, household_id, persistent_id, {_DATE.format(c="first_seen_date")} AS f, {_DATE.format(c="last_seen_date")} AS l
  FROM (SELECT vin, household_id, persistent_id, first_seen_date, last_seen_date FROM vehicle_records
        UNION ALL SELECT vin, household_id, persistent_id, first_seen_date, last_seen_date FROM record_changes) x
)"""

# Expected results (DuckDB), worked out day by day and enquiry by enquiry.
OWNERSHIP_CONFLICTS_SQL = f"""
WITH {_RECORDS},
d AS (
  SELECT DISTINCT vin, household_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day
  FROM r WHERE vin IS NOT NULL AND household_id IS NOT NULL AND f <= l
    AND vin IN (SELECT vin FROM r WHERE household_id IS NOT NULL GROUP BY vin HAVING count(DISTINCT household_id) > 1)
)
SELECT a.vin, a.household_id AS household_a, b.household_id AS household_b, count(*) AS overlap_days,
       min(a.day) AS overlap_from, max(a.day) AS overlap_to
FROM d a JOIN d b ON a.vin = b.vin AND a.day = b.day AND a.household_id < b.household_id
GROUP BY ALL"""

OWNER_ON_DATE_SQL = f"""
WITH {_RECORDS},
e AS (SELECT *, {_DATE.format(c="as_of_date")} AS day FROM owner_enquiries),
m AS (
  SELECT e.enquiry_id, r.*, row_number() OVER (
    PARTITION BY e.enquiry_id ORDER BY r.f DESC, r.l DESC NULLS LAST, r.persistent_id, r.household_id NULLS LAST) AS place
  FROM e JOIN r ON upper(regexp_replace(e.vin, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(r.vin, '^\\s+|\\s+$', '', 'g'))
    AND r.f <= e.day
  WHERE r.persistent_id IS NOT NULL
)
SELECT e.enquiry_id, e.vin, e.as_of_date, m.persistent_id, m.household_id, m.f AS owned_since,
       CASE WHEN m.f IS NOT NULL THEN coalesce(m.l >= e.day, false) END AS confirmed
FROM e LEFT JOIN m ON e.enquiry_id = m.enquiry_id AND m.place = 1"""

OWNERSHIP_SURVIVAL_SQL = f"""
WITH {_RECORDS},
v AS ({REFRESH_DIM_VEHICLE_SQL}),
s AS (SELECT vin, household_id, min(f) AS start, max(l) AS seen FROM r
      WHERE vin IS NOT NULL AND household_id IS NOT NULL AND f IS NOT NULL GROUP BY ALL),
t AS (
  SELECT v.auto_manufacturer_code AS code, n.stop IS NOT NULL AS ended,
         coalesce(n.stop - s.start, greatest(0, coalesce(s.seen - s.start, 0))) AS days
  FROM s JOIN v ON v.vin = s.vin
  LEFT JOIN (SELECT s.vin, s.start, min(o.start) AS stop FROM s JOIN s o ON o.vin = s.vin AND o.start > s.start GROUP BY ALL) n
    ON n.vin = s.vin AND n.start = s.start
),
y AS (SELECT code, unnest(generate_series(1, max(days) // 365)) AS years FROM t GROUP BY code),
d AS (SELECT code, days, count(*) FILTER (WHERE ended) AS ended FROM t GROUP BY ALL),
risk AS (
  SELECT d.code, d.days, d.ended, count(*) AS n
  FROM d JOIN t ON t.code IS NOT DISTINCT FROM d.code AND t.days >= d.days WHERE d.ended > 0 GROUP BY ALL
)
SELECT y.code AS auto_manufacturer_code, CAST(y.years AS INTEGER) AS years,
       (SELECT count(*) FROM t WHERE t.code IS NOT DISTINCT FROM y.code AND t.days >= y.years * 365) AS spells,
       coalesce((SELECT product(1 - ended / n) FROM risk
                 WHERE risk.code IS NOT DISTINCT FROM y.code AND risk.days <= y.years * 365), 1) AS kept_share
FROM y"""
