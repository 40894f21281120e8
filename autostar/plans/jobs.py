"""Runnable jobs: each takes a SparkSession and the folder holding the
delivered tables (``vehicle_records.parquet``, ``record_changes.parquet``,
``feed_lines.parquet``, ``code_dictionary.parquet``) and returns a DataFrame.

Star reports read the stored star of that folder, building it first when it is
missing or incomplete (see :func:`autostar.plans.star.ensure_star`).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from autostar.operators import (
    approx,
    baskets,
    dependencies,
    drift,
    graph,
    history,
    impute,
    literal,
    neighbours,
    ownership,
    propensity,
    quality,
    refresh,
    reports,
)
from autostar.operators.dimensions import ENTITY_SPECS, build_date_dimension, build_dimension
from autostar.operators.keys import with_source_position
from autostar.plans.star import (
    COUNTS_SCHEMA,
    STAGING,
    StarStore,
    build_delivery,
    build_literal_star,
    build_source,
    default_star_root,
    describe_star,
    ensure_star,
    refresh_star,
    register_star,
)
from autostar.sources import feed
from autostar.sources.schema import schema_validation as _schema_validation
from autostar.sources.snapshot import fingerprint, read_source
from autostar.sources.storage import file_signatures, is_folder, load_table, read_json, write_json
from autostar.streaming import deliveries as streams


def _star(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    return ensure_star(spark, data_dir).tables()


# --- staging and schema -------------------------------------------------------


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed copy of every delivered row and column (after checking the
    55 columns) and return the written table."""
    source = read_source(spark, data_dir)
    store = StarStore(spark, _work_area(spark, data_dir, "snapshot"))
    store.write(STAGING, source, fingerprint(source), "snapshot")
    return store.read(STAGING)


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, mistyped and extra columns of the delivered schema."""
    return _schema_validation(spark, load_table(spark, data_dir, "vehicle_records"))


# --- the star -----------------------------------------------------------------

STAR_DATABASE = "autostar"


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of a stored star; one row count per written table.

    Reports use the new star from then on; its tables can be queried by name in the database ``autostar``.
    """
    store = build_delivery(spark, data_dir, reuse=False)
    register_star(spark, store.root, STAR_DATABASE)
    return store.counts_frame()


def star_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete what a stopped ``star_build`` left behind so it equals one
    uninterrupted run; one row count per table."""
    return ensure_star(spark, data_dir, resume=True).counts_frame()


def star_build_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal star (no de-duplication), stored beside the conformed one."""
    root = f"{default_star_root(spark, data_dir)}-literal/{uuid.uuid4().hex}"
    return build_literal_star(spark, read_source(spark, data_dir), root)


def star_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored star after applying the change batches; one row count per table."""
    store = ensure_star(spark, data_dir)
    changes = read_source(spark, data_dir, "record_changes")
    return refresh_star(spark, store.root, changes, f"{store.root}-refreshed-{fingerprint(changes)}")


def _dimension(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        staging = read_source(spark, data_dir)
        if name == "dim_date":
            return build_date_dimension(staging)
        return build_dimension(staging, ENTITY_SPECS[name])

    job.__name__ = name
    job.__doc__ = f"The conformed {name} built from the delivery (not stored)."
    return job


dim_household = _dimension("dim_household")
dim_person = _dimension("dim_person")
dim_address = _dimension("dim_address")
dim_vehicle = _dimension("dim_vehicle")
dim_contact = _dimension("dim_contact")
dim_geography = _dimension("dim_geography")
dim_date = _dimension("dim_date")


def fact_vehicle_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed ownership fact, read from the stored star."""
    return _star(spark, data_dir)["fact_vehicle_ownership"]


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the stored fact."""
    return reports.fact_preview(_star(spark, data_dir))


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the eight stored star tables, as the catalog describes them."""
    store = ensure_star(spark, data_dir)
    register_star(spark, store.root, STAR_DATABASE)
    return describe_star(spark, STAR_DATABASE)


# --- reports --------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_star(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_states = _report(reports.top_states)
top_manufacturers = _report(reports.top_manufacturers)
fuel_distribution = _report(reports.fuel_distribution)
ownership_by_gender = _report(reports.ownership_by_gender)
vehicles_by_year = _report(reports.vehicles_by_year)
rank_by_home_value = _report(reports.rank_by_home_value)
total_vehicles = _report(reports.total_vehicles)
vehicles_per_household = _report(reports.vehicles_per_household)
regional_avg_year_by_zip = _report(reports.regional_avg_year_by_zip)
registrations_by_month = _report(reports.registrations_by_month)
household_fleet_profile = _report(reports.household_fleet_profile)
top_manufacturers_by_state = _report(reports.top_manufacturers_by_state)
contact_reach_by_state = _report(reports.contact_reach_by_state)
ownership_tenure_by_manufacturer = _report(reports.ownership_tenure_by_manufacturer)
vehicles_in_operation = _report(reports.vehicles_in_operation)
manufacturer_loyalty = _report(reports.manufacturer_loyalty)


def fuel_mix_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel distribution with labels from the code book."""
    return reports.fuel_mix_labeled(_star(spark, data_dir), load_table(spark, data_dir, "code_dictionary"))


household_segments = _report(reports.household_segments)
fuel_by_home_value = _report(reports.fuel_by_home_value)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost source rows, orphan keys and repeated grains of the stored star."""
    return quality.integrity_audit(read_source(spark, data_dir), _star(spark, data_dir))


# --- checks on the delivery ---------------------------------------------------------


def value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and malformed values per column and problem."""
    return quality.value_validation(read_source(spark, data_dir))


def duplicate_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats among delivered records."""
    return quality.duplicate_record_summary(read_source(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source columns determine which others, with few exceptions."""
    return dependencies.column_dependencies(read_source(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and distinct values of every delivered column."""
    return quality.staging_profile(read_source(spark, data_dir))


# --- vehicle and owner analytics ----------------------------------------------------


def vin_resale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles seen under several households, with first and last owner."""
    return history.vin_resale_history(read_source(spark, data_dir))


def current_vehicle_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's present owner, address and contact."""
    return history.current_vehicle_owners(read_source(spark, data_dir))


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households that claim the same vehicle for the same days."""
    return ownership.ownership_conflicts(read_source(spark, data_dir), read_source(spark, data_dir, "record_changes"))


def owner_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to enquiries about who owned a vehicle on a date."""
    changes = read_source(spark, data_dir, "record_changes")
    return ownership.owner_on_date(read_source(spark, data_dir), changes, load_table(spark, data_dir, "owner_enquiries"))


def ownership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long households keep the vehicles of each manufacturer."""
    changes = read_source(spark, data_dir, "record_changes")
    return ownership.ownership_survival(read_source(spark, data_dir), changes, refresh_dim_vehicle(spark, data_dir))


def vehicle_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each household is to take on another vehicle within a year."""
    return propensity.vehicle_purchase_propensity(_star(spark, data_dir))


def classes_owned_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle classes that households own together, and how much more often than by chance."""
    return baskets.classes_owned_together(_star(spark, data_dir))


def nearest_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every household."""
    return neighbours.nearest_households(read_source(spark, data_dir))


def vehicle_owner_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households connected through shared vehicles."""
    return graph.vehicle_owner_network(read_source(spark, data_dir))


def owner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids sharing a phone or an e-mail address, clustered."""
    return graph.owner_identity_clusters(read_source(spark, data_dir))


def fuel_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted fuel code for vehicles that have none."""
    return impute.fuel_code_imputation(_star(spark, data_dir)["dim_vehicle"])


def approx_distinct_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles, owners and households per state."""
    return approx.approx_distinct_by_state(read_source(spark, data_dir))


def approx_model_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate model-year percentiles per manufacturer."""
    return approx.approx_model_year_quantiles(read_source(spark, data_dir))


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make-model codes with at least one percent of records."""
    return approx.approx_frequent_models(read_source(spark, data_dir))


def sample_records_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent sample of records."""
    return approx.sample_records_by_state(read_source(spark, data_dir))


# --- the literally written star -----------------------------------------------------


def _literal(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        staging = with_source_position(read_source(spark, data_dir))
        return literal.literal_dimension(staging, name)

    job.__name__ = f"{name}_literal"
    job.__doc__ = f"{name} as literally written: one row per qualifying source row."
    return job


dim_household_literal = _literal("dim_household")
dim_person_literal = _literal("dim_person")
dim_address_literal = _literal("dim_address")
dim_vehicle_literal = _literal("dim_vehicle")
dim_contact_literal = _literal("dim_contact")
dim_geography_literal = _literal("dim_geography")


def fact_fanout_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the literally written fact would reach, without building it."""
    return literal.fact_fanout_estimate(read_source(spark, data_dir))


def fact_vehicle_ownership_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal fact in weighted form: one row per source row with its fan-out."""
    return literal.weighted_fact(read_source(spark, data_dir))


def literal_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reports over the literal star, in one long table."""
    return literal.literal_reports(read_source(spark, data_dir))


def _literal_report(fn, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_source(spark, data_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


top_states_literal = _literal_report(literal.literal_top_states, "top_states_literal")
top_manufacturers_literal = _literal_report(literal.literal_top_manufacturers, "top_manufacturers_literal")
fuel_distribution_literal = _literal_report(literal.literal_fuel_distribution, "fuel_distribution_literal")
ownership_by_gender_literal = _literal_report(literal.literal_ownership_by_gender, "ownership_by_gender_literal")
vehicles_by_year_literal = _literal_report(literal.literal_vehicles_by_year, "vehicles_by_year_literal")
rank_by_home_value_literal = _literal_report(literal.literal_rank_by_home_value, "rank_by_home_value_literal")
total_vehicles_literal = _literal_report(literal.literal_total_vehicles, "total_vehicles_literal")


# --- change batches -------------------------------------------------------------------


def _refresh(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        dim = _star(spark, data_dir)[name]
        changes = read_source(spark, data_dir, "record_changes")
        if name == "dim_date":
            return refresh.refresh_date_dimension(dim, changes)
        return refresh.refresh_dimension(dim, changes, ENTITY_SPECS[name])

    job.__name__ = f"refresh_{name}"
    job.__doc__ = f"{name} after applying the change batches in order."
    return job


refresh_dim_household = _refresh("dim_household")
refresh_dim_person = _refresh("dim_person")
refresh_dim_address = _refresh("dim_address")
refresh_dim_contact = _refresh("dim_contact")
refresh_dim_vehicle = _refresh("dim_vehicle")
refresh_dim_geography = _refresh("dim_geography")
refresh_dim_date = _refresh("dim_date")


def household_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each household, and the change batches between which it held."""
    dim = _star(spark, data_dir)["dim_household"]
    changes = read_source(spark, data_dir, "record_changes")
    return refresh.dimension_history(dim, changes, ENTITY_SPECS["dim_household"])


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each change batch departs from the snapshot in every column."""
    return drift.delivery_drift(read_source(spark, data_dir), read_source(spark, data_dir, "record_changes"))


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change batch: rows and new, changed and unchanged households."""
    dim = _star(spark, data_dir)["dim_household"]
    changes = read_source(spark, data_dir, "record_changes")
    return refresh.change_batch_summary(dim, changes, ENTITY_SPECS["dim_household"])


# --- delivery files ---------------------------------------------------------------------


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from the delivered lines, which are also appended to the ingested records."""
    records, quarantine = _feed_tables(spark, data_dir)
    feed.ingest_into(load_table(spark, data_dir, "feed_lines"), records, quarantine)
    return feed.feed_ingest(load_table(spark, data_dir, "feed_lines"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines rejected by ingestion, with the first rule they break."""
    records, quarantine = _feed_tables(spark, data_dir)
    feed.ingest_into(load_table(spark, data_dir, "feed_lines"), records, quarantine)
    return feed.feed_quarantine(load_table(spark, data_dir, "feed_lines"))


def delivery_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in delivered lines, add the accepted records to the source and build the star from both.

    Returns the row counts of the source, of the quarantined lines and of the eight star tables. The star of
    the source alone stays as it is; loading the same lines again reuses the star built before.
    """
    lines = load_table(spark, data_dir, "feed_lines")
    feed.ingest_into(lines, *_feed_tables(spark, data_dir))
    accepted = feed.feed_ingest(lines).withColumnRenamed("received_at", "delivered_at")
    source = read_source(spark, data_dir)
    source = source.unionByName(accepted.select(source.columns))
    star = build_source(spark, source, _work_area(spark, data_dir, "with-feed"), reuse=True)
    counts = [("source", source.count()), ("feed_quarantine", feed.feed_quarantine(lines).count())]
    return spark.createDataFrame(counts, COUNTS_SCHEMA).unionByName(star.counts_frame())


def _work_area(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{default_star_root(spark, data_dir)}-{name}"


def _feed_tables(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    base = _work_area(spark, data_dir, "feed")
    return f"{base}/records", f"{base}/quarantine"


# --- streams ------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, data_dir: str, name: str, table: str) -> tuple[str, str]:
    """Output and progress folders of a stream over one delivered table.

    They stay the same while the table only gains files; once known files have
    changed or gone, the stream starts afresh in new ones.
    """
    base = _work_area(spark, data_dir, f"stream-{name}")
    files = [list(x) for x in file_signatures(spark, load_table(spark, data_dir, table).inputFiles())]
    last = read_json(spark, f"{base}/current.json")
    known = {tuple(x) for x in last["files"]} if last else set()
    folder = last["folder"] if last and known <= {tuple(x) for x in files} else f"{base}/{uuid.uuid4().hex}"
    write_json(spark, f"{base}/current.json", {"folder": folder, "files": files})
    return f"{folder}/output", f"{folder}/checkpoint"


def _stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file name pattern of a delivered table, a single file or a folder of part files."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}.parquet")


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingestion of delivery lines; restarts resume from saved progress."""
    output, checkpoint = _stream_dirs(spark, data_dir, "feed", "feed_lines")
    streams.run_feed_ingest(streams.feed_stream(spark, *_stream_source(spark, data_dir, "feed_lines")), output, checkpoint)
    return streams.read_feed_records(spark, output)


def stream_deliveries_by_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming record counts per delivery day and state."""
    output, checkpoint = _stream_dirs(spark, data_dir, "day-state", "vehicle_records")
    stream = streams.record_stream(spark, *_stream_source(spark, data_dir, "vehicle_records"))
    streams.run_partials(stream, streams.day_state_partial, output, checkpoint)
    return streams.day_state_result(streams.read_partials(spark, output, streams.DAY_STATE_PARTIAL))


def stream_household_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-household vehicle and record tallies."""
    output, checkpoint = _stream_dirs(spark, data_dir, "households", "vehicle_records")
    stream = streams.record_stream(spark, *_stream_source(spark, data_dir, "vehicle_records"))
    streams.run_partials(stream, streams.household_partial, output, checkpoint)
    return streams.household_result(streams.read_partials(spark, output, streams.HOUSEHOLD_PARTIAL))


def stream_new_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming first delivery of every vehicle."""
    output, checkpoint = _stream_dirs(spark, data_dir, "new-vins", "vehicle_records")
    stream = streams.record_stream(spark, *_stream_source(spark, data_dir, "vehicle_records"))
    streams.run_partials(stream, streams.new_vin_partial, output, checkpoint)
    return streams.new_vin_result(streams.read_partials(spark, output, streams.NEW_VIN_PARTIAL))


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming removal of repeated records; each distinct record emitted once."""
    output, checkpoint = _stream_dirs(spark, data_dir, "dedup", "vehicle_records")
    streams.run_dedup(streams.record_stream(spark, *_stream_source(spark, data_dir, "vehicle_records")), output, checkpoint)
    return streams.read_dedup(spark, output)
