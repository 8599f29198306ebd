"""Runnable jobs over a folder of raw tables: each takes ``(spark, data_dir)``.

A job reads the raw tables it needs from ``data_dir``, runs one model or report, stores
what the model publishes (tables, views, files) in the shared folder named by
``spark.checkpoint.dir``, and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import month_label
from tripyard.functions.columns import source_month as month_of
from tripyard.operators import quality
from tripyard.plans import durations, ingest, layout, marts, reconcile, reports, staging, traffic
from tripyard.plans.warehouse import Warehouse, folder_tag
from tripyard.session import configure, shared_dir
from tripyard.schemas import FHV_LANDED, GREEN_TRIPS, YELLOW_TRIPS
from tripyard.sinks.files import publish_table, schema_location, write_parquet, write_repartitioned, write_single_file
from tripyard.sinks.jdbc import replace_rows
from tripyard.sources.jdbc import derby_url, read_jdbc_table
from tripyard.sources.files import dataset_tag, file_stats, read_table, table_path
from tripyard.sources.footers import parquet_footers

# Reference date for the recent-trips view when a job runs over the archived months.
ARCHIVE_AS_OF = "2021-12-31"
# Pickup zones are numbered from 1 to this; database reads are split over them.
HIGHEST_ZONE = 265


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, published as a view in the staging schema."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_staging("stage_green_trips", wh.stage_green())


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, published as a view in the staging schema."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_staging("stage_yellow_trips", wh.stage_yellow())


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips (repeats kept), published as a view in the staging schema."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_staging("stage_fhv_trips", wh.stage_fhv())


def staging_dev_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Development build of the green staging model, limited to ``n`` rows."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_staging("stage_green_trips_dev", staging.dev_sample(wh.stage_green(), n))


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, published as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("zone_dimension", wh.zones())


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trip facts, published as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("trip_facts", wh.trip_facts())


def fhv_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trip facts, published as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("fhv_trip_facts", wh.fhv_facts())


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per zone name and service; publication stops on a null total."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_revenue_mart(marts.monthly_zone_revenue(wh.trip_facts()))


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue with the prior year's quarter and growth, as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("quarterly_revenue_growth", marts.quarterly_revenue_growth(wh.trip_facts()))


def best_worst_growth_quarter(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Best and worst growth quarter of ``year`` per service."""
    wh = Warehouse(spark, data_dir)
    return marts.best_worst_growth_quarter(marts.quarterly_revenue_growth(wh.trip_facts()), year)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fare percentiles per service and month, as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("monthly_fare_percentiles", marts.monthly_fare_percentiles(wh.trip_facts()))


def approx_monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based fare percentiles per service and month."""
    wh = Warehouse(spark, data_dir)
    return marts.monthly_fare_percentiles(wh.trip_facts(), approximate=True)


def fhv_route_duration_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p90 for-hire duration per month and location pair, as a core table."""
    wh = Warehouse(spark, data_dir)
    return wh.publish_core("fhv_route_duration_p90", marts.route_duration_p90(wh.fhv_facts()))


def approx_route_duration_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p90 for-hire duration per month and location pair."""
    wh = Warehouse(spark, data_dir)
    return marts.route_duration_p90(wh.fhv_facts(), approximate=True)


def monthly_fare_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ranked by total valid fare within service and year."""
    wh = Warehouse(spark, data_dir)
    return marts.monthly_fare_rank(wh.trip_facts())


def borough_duration_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p90 for-hire duration per month and borough pair."""
    wh = Warehouse(spark, data_dir)
    return marts.borough_duration_p90(wh.fhv_facts())


def nth_slowest_destination(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 11, n: int = 2, origins=None
) -> DataFrame:
    """Per origin zone, the destination whose p90 duration ranks ``n``-th slowest."""
    wh = Warehouse(spark, data_dir)
    p90 = marts.route_duration_p90(wh.fhv_facts())
    return marts.nth_slowest_destination(p90, wh.raw("taxi_zones"), year, month, n, origins)


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type before and after staging."""
    wh = Warehouse(spark, data_dir)
    raw = wh.raw("green_trips").groupBy(F.col("payment_type").cast("bigint").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"))
    staged = wh.stage_green().groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return raw.select(F.lit("raw").alias("source"), "payment_type", "trips").unionByName(
        staged.select(F.lit("staged").alias("source"), "payment_type", "trips"))


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and trip ids per service in the trip facts."""
    wh = Warehouse(spark, data_dir)
    return marts.trips_by_service(wh.trip_facts())


def recent_trips(spark: SparkSession, data_dir: str, days_back: int | None = None,
                 as_of: str | None = None) -> DataFrame:
    """Trip facts of the last ``days_back`` days before ``as_of`` (today by default),
    published as a view."""
    wh = Warehouse(spark, data_dir)
    view = marts.recent_trips(wh.trip_facts(), days_back, as_of)
    return wh.publish_staging("recent_trips", view).select(
        "tripid", "service_type", "pickup_datetime", "pickup_zone", "total_amount")


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per data check on staged green trips and the revenue mart."""
    wh = Warehouse(spark, data_dir)
    return wh.quality_report()


def yellow_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per data check on staged yellow and for-hire trips; they only warn."""
    wh = Warehouse(spark, data_dir)
    zones = wh.raw("taxi_zones")
    return quality.staged_checks(wh.stage_yellow(), zones, "stage_yellow_trips").unionByName(
        quality.staged_checks(wh.stage_fhv(), zones, "stage_fhv_trips"))


def staging_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged green trips behind the quality report: one row per trip and check it fails."""
    wh = Warehouse(spark, data_dir)
    failing = quality.failing_rows(wh.stage_green(), wh.raw("taxi_zones"))
    return failing.select("check_name", "tripid", month_label("pickup_datetime").alias("pickup_month"), "pickup_locationid", "dropoff_locationid", "payment_type")


def fares_above_monthly_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with a fare above the 95th percentile of their service and month."""
    return marts.fares_above_monthly_percentile(Warehouse(spark, data_dir).trip_facts())


def trip_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per monthly file that reached the trip facts or were rejected, by reason.

    Rejected rows go to the core tables ``rejected_green_trips`` and ``rejected_yellow_trips``
    with their reason; the report is a core table too.
    """
    wh = Warehouse(spark, data_dir)
    counts = []
    for service in ("green", "yellow"):
        raw = wh.raw(f"{service}_trips")
        outcomes = reconcile.row_outcomes(raw, service, wh.zones())
        rejected = wh.publish_core(f"rejected_{service}_trips", outcomes.where(F.col("outcome").isin(*reconcile.REJECTED)))
        counts.append(reconcile.outcome_counts(raw, rejected, service.capitalize()))
    return wh.publish_core("trip_row_reconciliation", counts[0].unionByName(counts[1]))


def revenue_mart_refresh(spark: SparkSession, data_dir: str, source_month: str = "2021-06") -> DataFrame:
    """Bring the monthly revenue mart up to date with the late files of ``source_month`` and
    report the rows that changed.

    Staging keeps one row per vendor and pickup time across files, so a late row can displace
    trips of other months.  Only trips with a vendor and time that the late files hold are
    staged again: their old share of the mart is taken out and their new one put in.  The
    mart without the late files is built first, as the state to bring up to date.
    """
    wh = Warehouse(spark, data_dir)
    is_late = month_of("source_file").eqNullSafe(F.lit(source_month))

    def parts(pick) -> DataFrame:
        return marts.revenue_parts(wh.trip_facts(*[staging.stage_trips(pick(s), s) for s in ("green", "yellow")]))

    def touched(service: str) -> DataFrame:
        raw, keys = wh.raw(f"{service}_trips"), ["VendorID", PICKUP[service]]
        return raw.join(raw.where(is_late).select(*keys).distinct(), keys, "left_semi")

    before = wh.publish_core("monthly_zone_revenue_parts", parts(lambda s: wh.raw(f"{s}_trips").where(~is_late)))
    after = marts.adjusted_parts(before, removed=parts(lambda s: touched(s).where(~is_late)), added=parts(touched))
    return marts.revenue_changes(marts.revenue_from_parts(before), wh.publish_revenue_mart(marts.revenue_from_parts(after)))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis of each service are occupied at once, per day: peak, its time, and average."""
    return traffic.trips_under_way(Warehouse(spark, data_dir).trip_facts())


def complete_zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical travel time between all zones, by a chain of trips where a pair has none."""
    wh = Warehouse(spark, data_dir)
    return traffic.complete_times(traffic.direct_times(wh.trip_facts(), wh.fhv_facts()).checkpoint())


def predict_trip_duration(spark: SparkSession, data_dir: str, learn_before: str = "2021-07-01") -> DataFrame:
    """Durations of trips from a date on, predicted by what earlier trips took."""
    return durations.predict_later_trips(Warehouse(spark, data_dir).trip_facts(), learn_before)


def build_trip_marts(spark: SparkSession, data_dir: str, as_of: str | None = ARCHIVE_AS_OF) -> DataFrame:
    """Build the whole warehouse in dependency order; one row per published model."""
    return Warehouse(spark, data_dir).build(as_of=as_of)


# Ad-hoc reports over the raw tables ------------------------------------------------



def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return shared_dir(spark, "reports", folder_tag(data_dir), *parts)


def _new_out(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path for this run of a report, so that results of earlier runs stay readable."""
    return f"{_out(spark, data_dir, name)}/run-{uuid.uuid4().hex[:12]}"


def distance_bands(spark: SparkSession, data_dir: str, start: str = "2019-10-01 00:00:00",
                   end: str = "2019-11-01 00:00:00") -> DataFrame:
    """Green trips per distance band within a period (both ends inclusive)."""
    green = _raw(spark, data_dir, "green_trips")
    return reports.distance_bands(green, "lpep_pickup_datetime", "lpep_dropoff_datetime", start, end)


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date of the longest green trip by distance."""
    return reports.longest_trip_day(_raw(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


def top_pickup_zones(spark: SparkSession, data_dir: str, day: str = "2019-10-18", min_total: float = 200.0) -> DataFrame:
    """Green pickup zones whose total amount on ``day`` exceeds ``min_total``."""
    return reports.top_pickup_zones(_raw(spark, data_dir, "green_trips"), _raw(spark, data_dir, "taxi_zones"),
                                    "lpep_pickup_datetime", day, min_total)


def largest_tips_from_zone(spark: SparkSession, data_dir: str, pickup_zone: str = "Bramble Commons North",
                           start: str = "2019-10-01", end: str = "2019-11-01", k: int = 5) -> DataFrame:
    """Dropoff zones of the largest green tips from one pickup zone."""
    return reports.largest_tips_from_zone(_raw(spark, data_dir, "green_trips"), _raw(spark, data_dir, "taxi_zones"),
                                          "lpep_pickup_datetime", pickup_zone, start, end, k)


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct yellow pickup locations."""
    return reports.distinct_pickup_locations(_raw(spark, data_dir, "yellow_trips"))


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return reports.zero_fare_trips(_raw(spark, data_dir, "yellow_trips"))


def trip_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a vendor in the yellow trip table."""
    return reports.trip_row_counts(_raw(spark, data_dir, "yellow_trips"))


def latest_dropoffs_in_period(spark: SparkSession, data_dir: str, start: str = "2021-03-01",
                              end: str = "2021-03-15", k: int = 100) -> DataFrame:
    """The latest yellow dropoff times within a date range."""
    return reports.latest_dropoffs_in_period(_raw(spark, data_dir, "yellow_trips"), "tpep_dropoff_datetime", start, end, k)


def trip_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` yellow trips."""
    return reports.trip_preview(_raw(spark, data_dir, "yellow_trips"), n)


def monthly_trips_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup month across all four services."""
    tables = [_raw(spark, data_dir, n) for n in ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips")]
    return reports.monthly_trips_all_services(*tables)


def approx_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup locations per service and month."""
    return reports.approx_distinct_pickup_locations(_raw(spark, data_dir, "yellow_trips"), _raw(spark, data_dir, "green_trips"))


def monthly_location_revenue_report(spark: SparkSession, green_path: str, yellow_path: str, output: str | None = None,
                                    table: str | None = None) -> DataFrame:
    """The batch revenue report: read both services from their paths, then write the
    report as one Parquet file at ``output`` or overwrite the warehouse ``table``."""
    configure(spark)
    view = f"trips_data_{folder_tag(green_path + '|' + yellow_path)}"
    report = reports.monthly_location_revenue(spark.read.parquet(green_path), spark.read.parquet(yellow_path), view)
    if table is not None:
        return spark.table(publish_table(report, table))
    write_single_file(report, output)
    return spark.read.parquet(output)


def monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup location and service, written as a single file."""
    return monthly_location_revenue_report(
        spark, table_path(data_dir, "green_trips"), table_path(data_dir, "yellow_trips"),
        output=_new_out(spark, data_dir, "monthly_location_revenue"))


HOURLY_SINCE = "2020-01-01 00:00:00"
PICKUP = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}


def _hourly(spark: SparkSession, data_dir: str, since: str) -> dict[str, DataFrame]:
    written = {}
    for service, pickup in PICKUP.items():
        path = _new_out(spark, data_dir, f"hourly_{service}")
        write_parquet(reports.hourly_zone_revenue(_raw(spark, data_dir, f"{service}_trips"), pickup, since), path)
        written[service] = spark.read.parquet(path)
    return written


def hourly_zone_revenue(spark: SparkSession, data_dir: str, since: str = HOURLY_SINCE) -> DataFrame:
    """Hourly revenue per location for each service, one Parquet dataset per service."""
    parts = [df.select(F.lit(s).alias("service"), "*") for s, df in _hourly(spark, data_dir, since).items()]
    return parts[0].unionByName(parts[1])


def hourly_service_comparison(spark: SparkSession, data_dir: str, since: str = HOURLY_SINCE) -> DataFrame:
    """Green and yellow hourly revenue side by side with zone details, written as Parquet."""
    hourly = _hourly(spark, data_dir, since)
    joined = reports.hourly_service_comparison(hourly["green"], hourly["yellow"], _raw(spark, data_dir, "taxi_zones"))
    path = _new_out(spark, data_dir, "hourly_comparison")
    write_parquet(joined, path)
    return spark.read.parquet(path)


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2021-10-15") -> DataFrame:
    """Yellow trips starting on one date."""
    return reports.trips_on_day(_raw(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", day)


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest yellow trip in calendar-day hours and in elapsed hours."""
    return reports.longest_trip_hours(_raw(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime")


def least_frequent_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rarest yellow pickup location and its zone name."""
    return reports.least_frequent_pickup_zone(_raw(spark, data_dir, "yellow_trips"), _raw(spark, data_dir, "taxi_zones"))


def hvfhv_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short base ids of high-volume trips with their dates."""
    return reports.hvfhv_base_ids(_raw(spark, data_dir, "hvfhv_trips"))


def trips_for_license(spark: SparkSession, data_dir: str, licence: str = "HL0103") -> DataFrame:
    """High-volume trips of one licence holder."""
    return reports.trips_for_license(_raw(spark, data_dir, "hvfhv_trips"), licence)


# Ingestion and table layouts -------------------------------------------------------

YELLOW_CORE_COLUMNS = [f.name for f in YELLOW_TRIPS.fields if f.name != "airport_fee"]


def normalize_fhv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed for-hire trips with parsed times and missing location ids as 0."""
    return staging.normalize_fhv_landing(_raw(spark, data_dir, "fhv_trips"))


def backfill_trip_months(spark: SparkSession, data_dir: str, start: str = "2019-01", end: str = "2021-12",
                         as_of: str = "2022-02-15") -> DataFrame:
    """Land yellow, green and for-hire months into one lake; rows landed per month."""
    sources = {s: _raw(spark, data_dir, f"{s}_trips") for s in ("yellow", "green", "fhv")}
    roots = ingest.backfill(sources, _out(spark, data_dir, "lake"), start, end, as_of)
    return ingest.lake_month_counts(spark, roots).checkpoint()  # a rerun replaces the files


def trip_counts_by_service_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named external tables per service, counted per service and file year."""
    configure(spark)
    database = schema_location(spark, _out(spark, data_dir, "external"), f"landing_{folder_tag(data_dir)}")
    from pyspark.sql.types import StringType, StructField, StructType

    def with_file(schema: StructType) -> StructType:
        return StructType(schema.fields + [StructField("source_file", StringType(), True)])

    paths = {s: table_path(data_dir, f"{s}_trips") for s in ("yellow", "green", "fhv")}
    schemas = {"yellow": with_file(YELLOW_TRIPS), "green": with_file(GREEN_TRIPS), "fhv": with_file(FHV_LANDED)}
    tables = ingest.register_service_tables(spark, paths, schemas, database)
    return ingest.trip_counts_by_service_year(tables)


def union_drifted_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire and high-volume trips in one declared schema."""
    return ingest.union_drifted_fhv(_raw(spark, data_dir, "fhv_trips"), _raw(spark, data_dir, "hvfhv_trips"))


def _yellow_layout(spark: SparkSession, data_dir: str, name: str, ts: str | None = None, date_col: str | None = None) -> str:
    """Name of a table with all yellow trips: plain, or partitioned by the date of ``ts`` and
    clustered by vendor.  It is written once and used again while the trips' files stay the
    same; the tag of those files is stored last, so a table that isn't complete has none."""
    configure(spark)
    database = schema_location(spark, _out(spark, data_dir, "layout"), f"layout_{folder_tag(data_dir)}")
    table, source = f"{database}.{name}", dataset_tag(spark, table_path(data_dir, "yellow_trips"))
    if spark.catalog.tableExists(table) and source in [r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == "source_files"]:
        return table
    core = _raw(spark, data_dir, "yellow_trips").select(*YELLOW_CORE_COLUMNS)
    if date_col is None:
        layout.write_plain(core, table)
    else:
        layout.write_partitioned_clustered(core, table, ts, date_col)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('source_files' = '{source}')")
    return table


def _by_dropoff_date(spark: SparkSession, data_dir: str) -> str:
    return _yellow_layout(spark, data_dir, "yellow_by_dropoff_date", "tpep_dropoff_datetime", "dropoff_date")


def layout_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as a plain table and partitioned by dropoff date, clustered by vendor."""
    _yellow_layout(spark, data_dir, "yellow_plain")
    return spark.table(_by_dropoff_date(spark, data_dir)).select(
        "VendorID", F.col("tpep_pickup_datetime").cast("timestamp").alias("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp").alias("tpep_dropoff_datetime"),
        "PULocationID", "fare_amount", "total_amount", "dropoff_date")


def layout_scan_footprint(spark: SparkSession, data_dir: str, start: str = "2021-03-01",
                          end: str = "2021-03-15") -> DataFrame:
    """Files, bytes and rows that a dropoff-date range query opens on the plain yellow table
    and on the table partitioned by dropoff date: what partition pruning saves."""
    plain, partitioned = _yellow_layout(spark, data_dir, "yellow_plain"), _by_dropoff_date(spark, data_dir)
    in_range = F.col("dropoff_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return layout.scan_footprint(spark.table(plain), "plain").unionByName(
        layout.scan_footprint(spark.table(partitioned), "partitioned_by_dropoff_date", in_range))


def vendor_trips_by_layout_bytes(spark: SparkSession, data_dir: str, vendor: int = 1, start: str = "2019-06-01", end: str = "2020-12-31") -> DataFrame:
    """Row groups, rows and bytes that one vendor's trip count over a pickup date range reads on
    the plain yellow table and on the one partitioned by pickup date and clustered by vendor."""
    plain = _yellow_layout(spark, data_dir, "yellow_plain")
    dated = _yellow_layout(spark, data_dir, "yellow_by_pickup_date", "tpep_pickup_datetime", "pickup_date")
    first, after = (dt.datetime.fromisoformat(d) - dt.datetime(1970, 1, 1) for d in (start, end))
    times = (first // dt.timedelta(microseconds=1), (after + dt.timedelta(days=1)) // dt.timedelta(microseconds=1) - 1)
    is_vendor = {"VendorID": (vendor, vendor)}
    date = F.regexp_extract("file_path", r"pickup_date=(\d{4}-\d{2}-\d{2})", 1)
    footers = [parquet_footers(spark, layout.table_folder(spark, t)) for t in (plain, dated)]
    return layout.read_footprint(footers[0], "plain", ["VendorID", "tpep_pickup_datetime"], is_vendor | {"tpep_pickup_datetime": times}).unionByName(
        layout.read_footprint(footers[1].where(date.between(start, end)), "partitioned_by_pickup_date", ["VendorID"], is_vendor))


def cluster_trips_by_both_zones(spark: SparkSession, data_dir: str, rows_per_block: int = 10_000) -> DataFrame:
    """Store yellow trips clustered by pickup and dropoff zone at once, and report the rows that a
    filter for each single zone reads."""
    configure(spark)
    database = schema_location(spark, _out(spark, data_dir, "layout"), f"layout_{folder_tag(data_dir)}")
    columns = ["PULocationID", "DOLocationID"]
    table = layout.write_clustered_by_both(_raw(spark, data_dir, "yellow_trips"), f"{database}.yellow_by_zones", *columns, rows_per_block)
    footers = parquet_footers(spark, layout.table_folder(spark, table))
    return layout.rows_read_per_value(footers, spark.table(table), columns).select("column_name", F.col("value").cast("int").alias("zone_id"), "trips", "rows_read")


def vendors_in_period(spark: SparkSession, data_dir: str, start: str = "2019-06-01", end: str = "2019-06-30") -> DataFrame:
    """Distinct yellow vendors with a pickup dated in the range."""
    return layout.vendors_in_period(_raw(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", start, end)


def vendor_trips_in_period(spark: SparkSession, data_dir: str, vendor: int = 1, start: str = "2019-06-01",
                           end: str = "2020-12-31") -> DataFrame:
    """One vendor's yellow trips over a pickup date range, on a table partitioned by pickup
    date and clustered by vendor (the filter prunes partitions and row groups)."""
    table = _yellow_layout(spark, data_dir, "yellow_by_pickup_date", "tpep_pickup_datetime", "pickup_date")
    return layout.vendor_trips_in_period(spark.table(table), "tpep_pickup_datetime", vendor, start, end,
                                         partition_col="pickup_date")


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dropoff-date partition of yellow trips, largest first."""
    dated = layout.with_date_partition(_raw(spark, data_dir, "yellow_trips"), "tpep_dropoff_datetime", "dropoff_date")
    return layout.partition_row_counts(dated.select("dropoff_date"), "dropoff_date")


def dataset_file_stats(spark: SparkSession, data_dir: str, n_files: int = 4) -> DataFrame:
    """Write yellow trips as ``n_files`` Parquet files and report each file's size and rows."""
    path = _new_out(spark, data_dir, "yellow_dataset")
    write_repartitioned(_raw(spark, data_dir, "yellow_trips"), path, n_files)
    stats = file_stats(spark.read.parquet(path))
    return stats.select(F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "file_size", "rows")


def load_trips_to_database(spark: SparkSession, data_dir: str, month: str = "2019-10", batch_size: int = 100_000,
                           url: str | None = None, connections: int = 8) -> DataFrame:
    """Replace table green_taxi_<yyyy>_<MM> with one month of green trips, inserted in
    batches, and read it back through a database query.  Without ``url`` an embedded
    Derby database in the shared folder stands in for the relational database."""
    configure(spark)
    url = url or derby_url(_out(spark, data_dir, "database"))
    table = f"green_taxi_{month.replace('-', '_')}"
    rows = _raw(spark, data_dir, "green_trips").where(F.col("source_file").contains(month)).drop("source_file")
    rows = rows.select(*[F.col(c).cast("timestamp").alias(c) if "datetime" in c else F.col(c) for c in rows.columns])
    replace_rows(rows, url, table, batch_size=batch_size, connections=connections)
    return read_jdbc_table(spark, url, f"(SELECT * FROM {table}) trips", partition_column="PULocationID",
                           lower=1, upper=HIGHEST_ZONE + 1, num_partitions=connections)


def vendors_in_dropoff_period(spark: SparkSession, data_dir: str, start: str = "2021-03-01",
                              end: str = "2021-03-15") -> DataFrame:
    """Distinct yellow vendors with a dropoff dated in [start, end], read from the table
    partitioned by dropoff date so only those dates' partitions are scanned."""
    return layout.vendors_in_period(spark.table(_by_dropoff_date(spark, data_dir)), "tpep_dropoff_datetime", start, end,
                                    partition_col="dropoff_date")
