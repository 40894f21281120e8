"""Reports over the stored star.

Every report joins the fact to a dimension by surrogate key. The fact is first
aggregated by that key (partial aggregation happens before the shuffle), so the
join sees one row per referenced dimension row instead of one per fact row.
``star`` is a mapping from table name to DataFrame, as returned by
:func:`autostar.plans.star.open_star`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autostar.functions.columns import date_of_key, share_pct

FACT = "fact_vehicle_ownership"
Star = Mapping[str, DataFrame]


def _by_key(star: Star, fk: str, *aggs) -> DataFrame:
    aggs = aggs or (F.count(F.lit(1)).alias("n"),)
    return star[FACT].groupBy(fk).agg(*aggs)


def _vehicle_counts(star: Star, attr: str) -> DataFrame:
    per_vehicle = _by_key(star, "dim_vehicle_key")
    vehicles = star["dim_vehicle"].select("vehicle_key", attr)
    joined = per_vehicle.join(vehicles, F.col("dim_vehicle_key") == F.col("vehicle_key"))
    return joined.groupBy(attr).agg(F.sum("n").cast("bigint").alias("vehicle_count"))


def top_states(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` states with most fact rows and their share of all fact rows."""
    per_address = _by_key(
        star, "dim_address_key", F.count(F.lit(1)).alias("n"), F.max("total_vehicles_global").alias("total")
    )
    addresses = star["dim_address"].select("address_key", "state")
    joined = per_address.join(addresses, F.col("dim_address_key") == F.col("address_key"))
    per_state = joined.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("vehicle_count"), F.max("total").alias("total")
    )
    return (
        per_state.select(
            "state", "vehicle_count", share_pct("vehicle_count", "total").alias("market_share_pct")
        )
        .orderBy(F.col("vehicle_count").desc(), F.col("state").asc_nulls_last())
        .limit(k)
    )


def top_manufacturers(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` manufacturer codes with most fact rows (largest first)."""
    return (
        _vehicle_counts(star, "auto_manufacturer_code")
        .orderBy(F.col("vehicle_count").desc(), F.col("auto_manufacturer_code").asc_nulls_last())
        .limit(k)
    )


def fuel_distribution(star: Star) -> DataFrame:
    """Fact rows per fuel code, NULL included."""
    return _vehicle_counts(star, "vehicle_fuel_code")


def ownership_by_gender(star: Star) -> DataFrame:
    """Fact rows per owner gender, NULL included."""
    per_person = _by_key(star, "dim_person_key")
    people = star["dim_person"].select("person_key", "gender")
    joined = per_person.join(people, F.col("dim_person_key") == F.col("person_key"))
    return joined.groupBy("gender").agg(F.sum("n").cast("bigint").alias("vehicle_count"))


def vehicles_by_year(star: Star) -> DataFrame:
    """Fact rows per known model year, ascending."""
    return (
        _vehicle_counts(star, "auto_year")
        .where(F.col("auto_year").isNotNull())
        .orderBy("auto_year")
    )


def rank_by_home_value(star: Star) -> DataFrame:
    """Mean in-household rank per known home value band (a mean rank, not a vehicle count)."""
    per_household = _by_key(
        star,
        "dim_household_key",
        F.sum("vehicle_rank_in_household").alias("rank_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    households = star["dim_household"].select("household_key", "home_market_value")
    joined = per_household.join(households, F.col("dim_household_key") == F.col("household_key"))
    return (
        joined.where(F.col("home_market_value").isNotNull())
        .groupBy("home_market_value")
        .agg((F.sum("rank_sum").cast("double") / F.sum("n")).alias("avg_cars_per_household"))
        .orderBy("home_market_value")
    )


def total_vehicles(star: Star) -> DataFrame:
    """Non-NULL ``total_vehicles_global`` values: the fact's row count."""
    return star[FACT].agg(F.count("total_vehicles_global").cast("bigint").alias("total_vehicles_in_database"))


def vehicles_per_household(star: Star) -> DataFrame:
    """Mean distinct vehicles per household, by known home value band."""
    pairs = star[FACT].select("dim_household_key", "dim_vehicle_key").distinct()
    per_household = pairs.groupBy("dim_household_key").agg(F.count(F.lit(1)).alias("vehicles"))
    households = star["dim_household"].select("household_key", "home_market_value")
    joined = per_household.join(households, F.col("dim_household_key") == F.col("household_key"))
    return (
        joined.where(F.col("home_market_value").isNotNull())
        .groupBy("home_market_value")
        .agg(
            F.avg(F.col("vehicles").cast("double")).alias("avg_vehicles"),
            F.count(F.lit(1)).cast("bigint").alias("households_counted"),
        )
        .orderBy("home_market_value")
    )


def fact_preview(star: Star, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the stored fact."""
    return star[FACT].limit(n)


def regional_avg_year_by_zip(star: Star) -> DataFrame:
    """Fact rows and mean model year per ZIP (NULL ZIP one group)."""
    pairs = _by_key_pair(star, "dim_address_key", "dim_vehicle_key")
    joined = pairs.join(
        star["dim_address"].select("address_key", "zip5"), F.col("dim_address_key") == F.col("address_key")
    ).join(star["dim_vehicle"].select("vehicle_key", "auto_year"), F.col("dim_vehicle_key") == F.col("vehicle_key"))
    year = F.col("auto_year").cast("bigint")
    return joined.groupBy("zip5").agg(
        F.sum("n").cast("bigint").alias("vehicle_count"),
        (F.sum(year * F.col("n")).cast("double") / F.sum(F.when(year.isNotNull(), F.col("n")))).alias(
            "avg_model_year"
        ),
    )


def _by_key_pair(star: Star, a: str, b: str) -> DataFrame:
    return star[FACT].groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


def registrations_by_month(star: Star) -> DataFrame:
    """Fact rows by year and month first seen, and how many have a last-seen date."""
    per_day = star[FACT].groupBy("dim_date_first_key").agg(
        F.count(F.lit(1)).alias("n"), F.count("dim_date_last_key").alias("still")
    )
    key = F.col("dim_date_first_key")
    return (
        per_day.groupBy(
            (key / 10000).cast("int").alias("year"), ((key / 100).cast("int") % 100).cast("int").alias("month")
        )
        .agg(F.sum("n").cast("bigint").alias("vehicle_count"), F.sum("still").cast("bigint").alias("still_seen_count"))
        .orderBy("year", "month")
    )


def vehicles_in_operation(star: Star) -> DataFrame:
    """Distinct vehicles on the road and their mean age, per month and state.

    A fact row covers the months from its first to its last sighting. Only the months in which a count changes
    are shuffled; those between are filled in at the end.
    """
    def month_of(key: str):
        return (F.col(key) / 10000).cast("int") * 12 + (F.col(key) / 100).cast("int") % 100 - 1

    first = month_of("dim_date_first_key")
    stays = star[FACT].select(
        "dim_vehicle_key", "dim_address_key", first.alias("first"), F.greatest(first, month_of("dim_date_last_key")).alias("last")
    )
    stays = stays.groupBy("dim_vehicle_key", "dim_address_key", "first").agg(F.max("last").alias("last"))
    addresses = star["dim_address"].select("address_key", "state")
    spans = stays.join(addresses, F.col("dim_address_key") == F.col("address_key"))
    spans = spans.groupBy("state", "dim_vehicle_key", "first").agg(F.max("last").alias("last"))
    # Each span keeps the months that earlier ones leave free, so a vehicle counts once a month.
    earlier = Window.partitionBy("state", "dim_vehicle_key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("free", F.greatest("first", F.max("last").over(earlier) + 1)).where("free <= last")
    vehicles = star["dim_vehicle"].select("vehicle_key", "auto_year")
    spans = spans.join(vehicles, F.col("dim_vehicle_key") == F.col("vehicle_key"))

    comes = F.struct(F.col("free").alias("month"), F.lit(1).alias("n"))
    goes = F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("n"))
    steps = spans.select("state", "auto_year", F.inline(F.array(comes, goes)))
    changes = steps.groupBy("state", "month").agg(
        F.sum("n").alias("vehicles"),
        F.sum(F.when(F.col("auto_year").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.coalesce(F.col("auto_year").cast("bigint") * F.col("n"), F.lit(0))).alias("years"),
    )
    so_far = Window.partitionBy("state").orderBy("month")
    totals = changes.select(
        "state",
        *[F.sum(c).over(so_far).alias(c) for c in ("vehicles", "known", "years")],
        "month",
        F.lead("month").over(so_far).alias("next"),
    )
    months = totals.where("vehicles > 0").withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
    year = (F.col("month") / 12).cast("int")
    age = (year * F.col("known") - F.col("years")) / F.col("known")
    return months.select(
        year.alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
        "state",
        F.col("vehicles").cast("bigint").alias("vehicles"),
        F.when(F.col("known") > 0, age).alias("avg_age_years"),
    )


def manufacturer_loyalty(star: Star) -> DataFrame:
    """Which manufacturer households turn to with their next vehicle.

    A household's vehicles go by the day they were first seen there, then by VIN, as vehicle keys do. Moves
    within a day and moves from one day to the next are counted apart, so no task orders all vehicles
    of a large fleet.
    """
    owned = star[FACT].groupBy("dim_household_key", "dim_vehicle_key").agg(F.min("dim_date_first_key").alias("day"))
    vehicles = star["dim_vehicle"].select("vehicle_key", F.col("auto_manufacturer_code").alias("code"))
    owned = owned.join(vehicles, F.col("dim_vehicle_key") == F.col("vehicle_key"))
    vehicle = F.struct("vehicle_key", "code")

    same_day = Window.partitionBy("dim_household_key", "day").orderBy("vehicle_key")
    within = owned.select(F.lag(vehicle).over(same_day).alias("a"), vehicle.alias("b"))
    days = owned.groupBy("dim_household_key", "day").agg(F.min(vehicle).alias("b"), F.max(vehicle).alias("latest"))
    by_day = Window.partitionBy("dim_household_key").orderBy("day")
    between = days.select(F.lag("latest").over(by_day).alias("a"), "b")

    moves = within.unionByName(between).where(F.col("a").isNotNull())
    moves = moves.groupBy(F.col("a.code").alias("from_code"), F.col("b.code").alias("to_code")).agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_code")))


def household_fleet_profile(star: Star) -> DataFrame:
    """Per household with fact rows: distinct vehicles, fact rows, newest and oldest year."""
    pairs = _by_key_pair(star, "dim_household_key", "dim_vehicle_key")
    with_year = pairs.join(
        star["dim_vehicle"].select("vehicle_key", "auto_year"), F.col("dim_vehicle_key") == F.col("vehicle_key")
    )
    per_household = with_year.groupBy("dim_household_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        F.sum("n").cast("bigint").alias("fact_rows"),
        F.max("auto_year").alias("newest_year"),
        F.min("auto_year").alias("oldest_year"),
    )
    households = star["dim_household"].select(
        "household_key", "household_id", F.col("number_of_vehicles_per_household").alias("declared_vehicles")
    )
    return per_household.join(households, F.col("dim_household_key") == F.col("household_key")).select(
        "household_id", "vehicles", "fact_rows", "newest_year", "oldest_year", "declared_vehicles"
    )


def top_manufacturers_by_state(star: Star, k: int = 3) -> DataFrame:
    """Per state, the ``k`` manufacturer codes with most fact rows."""
    pairs = _by_key_pair(star, "dim_address_key", "dim_vehicle_key")
    joined = pairs.join(
        star["dim_address"].select("address_key", "state"), F.col("dim_address_key") == F.col("address_key")
    ).join(
        star["dim_vehicle"].select("vehicle_key", "auto_manufacturer_code"),
        F.col("dim_vehicle_key") == F.col("vehicle_key"),
    )
    counts = joined.groupBy("state", "auto_manufacturer_code").agg(F.sum("n").cast("bigint").alias("vehicle_count"))
    w = Window.partitionBy("state").orderBy(
        F.col("vehicle_count").desc(), F.col("auto_manufacturer_code").asc_nulls_last()
    )
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("state", "position", "auto_manufacturer_code", "vehicle_count")
    )


def contact_reach_by_state(star: Star) -> DataFrame:
    """Per state: owners, owners with an e-mail, owners that may be called."""
    triples = star[FACT].select("dim_address_key", "dim_person_key", "dim_contact_key").distinct()
    contacts = star["dim_contact"].select(
        "contact_key",
        F.col("email").isNotNull().alias("has_email"),
        ((F.col("dnc") == "N") & F.col("phone").isNotNull()).alias("callable"),
    )
    joined = triples.join(
        star["dim_address"].select("address_key", "state"), F.col("dim_address_key") == F.col("address_key")
    ).join(contacts, F.col("dim_contact_key") == F.col("contact_key"))
    per_owner = joined.groupBy("state", "dim_person_key").agg(
        F.max(F.coalesce("has_email", F.lit(False)).cast("int")).alias("e"),
        F.max(F.coalesce("callable", F.lit(False)).cast("int")).alias("c"),
    )
    return per_owner.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("owners"),
        F.sum("e").cast("bigint").alias("owners_with_email"),
        F.sum("c").cast("bigint").alias("callable_owners"),
    )


def fuel_mix_labeled(star: Star, code_dictionary: DataFrame) -> DataFrame:
    """Fuel distribution with each code's label from the code book (smallest label if several)."""
    labels = (
        code_dictionary.where(F.col("code_type") == "vehicle_fuel_code")
        .groupBy(F.col("code").alias("l_code"))
        .agg(F.min("label").alias("fuel_label"))
    )
    dist = fuel_distribution(star)
    return dist.join(labels, F.col("vehicle_fuel_code") == F.col("l_code"), "left").select(
        "vehicle_fuel_code", "fuel_label", "vehicle_count"
    )


def ownership_tenure_by_manufacturer(star: Star) -> DataFrame:
    """Mean and longest days from first to last sighting, per manufacturer code."""
    tenure = F.datediff(date_of_key("dim_date_last_key"), date_of_key("dim_date_first_key"))
    per_vehicle = (
        star[FACT]
        .where(F.col("dim_date_last_key").isNotNull())
        .groupBy("dim_vehicle_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(tenure).alias("days"), F.max(tenure).alias("longest"))
    )
    joined = per_vehicle.join(
        star["dim_vehicle"].select("vehicle_key", "auto_manufacturer_code"),
        F.col("dim_vehicle_key") == F.col("vehicle_key"),
    )
    return joined.groupBy("auto_manufacturer_code").agg(
        F.sum("n").cast("bigint").alias("fact_rows"),
        (F.sum("days").cast("double") / F.sum("n")).alias("avg_tenure_days"),
        F.max("longest").cast("int").alias("max_tenure_days"),
    )


def _tier(col: str, bands: dict[str, str]):
    expr = F.lit("unknown")
    for tier, letters in bands.items():
        expr = F.when(F.col(col).isin(*letters), tier).otherwise(expr)
    return expr


# Home value bands run A (lowest) to K, income bands A to L.
VALUE_TIERS = {"low": "ABC", "middle": "DEFG", "high": "HIJK"}
INCOME_TIERS = {"low": "ABCD", "middle": "EFGH", "high": "IJKL"}


def household_segments(star: Star) -> DataFrame:
    """Households per marketing segment: tenure, home value tier, income tier,
    children and fleet size (distinct vehicles in the fact), with the mean
    fleet size and each segment's share of all households."""
    fleets = (
        star[FACT].select("dim_household_key", "dim_vehicle_key").distinct()
        .groupBy("dim_household_key").agg(F.count(F.lit(1)).alias("vehicles"))
    )
    households = star["dim_household"].join(
        fleets, F.col("household_key") == F.col("dim_household_key"), "left"
    ).select(
        F.coalesce("home_owner_renter", F.lit("U")).alias("home_owner_renter"),
        _tier("home_market_value", {k: list(v) for k, v in VALUE_TIERS.items()}).alias("value_tier"),
        _tier("income_estimated_household", {k: list(v) for k, v in INCOME_TIERS.items()}).alias("income_tier"),
        F.coalesce("presence_of_children", F.lit("U")).alias("presence_of_children"),
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
    )
    fleet = (
        F.when(F.col("vehicles") == 0, "none")
        .when(F.col("vehicles") == 1, "one")
        .when(F.col("vehicles") == 2, "two")
        .otherwise("three_plus")
    )
    total = star["dim_household"].count()
    segments = households.withColumn("fleet_size", fleet).groupBy(
        "home_owner_renter", "value_tier", "income_tier", "presence_of_children", "fleet_size"
    ).agg(F.count(F.lit(1)).alias("households"), F.avg("vehicles").alias("avg_vehicles"))
    return segments.select(
        "home_owner_renter",
        "value_tier",
        "income_tier",
        "presence_of_children",
        "fleet_size",
        F.col("households").cast("bigint").alias("households"),
        "avg_vehicles",
        share_pct("households", F.lit(total)).alias("household_share_pct"),
    )


def fuel_by_home_value(star: Star) -> DataFrame:
    """Fact rows per home value band and fuel code, with each fuel's share of
    its band (NULL band and NULL fuel are groups of their own)."""
    pairs = _by_key_pair(star, "dim_household_key", "dim_vehicle_key")
    joined = pairs.join(
        star["dim_household"].select("household_key", "home_market_value"),
        F.col("dim_household_key") == F.col("household_key"),
    ).join(
        star["dim_vehicle"].select("vehicle_key", "vehicle_fuel_code"),
        F.col("dim_vehicle_key") == F.col("vehicle_key"),
    )
    counts = joined.groupBy("home_market_value", "vehicle_fuel_code").agg(
        F.sum("n").cast("bigint").alias("vehicle_count")
    )
    band = Window.partitionBy("home_market_value")
    return counts.select(
        "home_market_value",
        "vehicle_fuel_code",
        "vehicle_count",
        share_pct("vehicle_count", F.sum("vehicle_count").over(band)).alias("share_of_band_pct"),
    )
