"""Message and stream jobs over broker topics dumped as tables: each takes ``(spark, data_dir)``.

Publishing jobs encode trip rows and write them to a topic.  Decoding jobs read a topic
from its earliest record.  Stream jobs run Structured Streaming queries over the dumped
topic with the file source (``availableNow``), checkpointing in the shared folder, so a
rerun resumes where the last run stopped; their sinks are replay-safe.  Jobs whose
results depend on a per-record watermark replay the topic in broker order instead.
Without a broker or database address, a Parquet message log and an embedded Derby
database in the shared folder stand in for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.relational import top_k
from tripyard.operators.sessions import session_summaries
from tripyard.plans.warehouse import folder_tag
from tripyard.session import configure, fresh_dir, shared_dir
from tripyard.sources.files import first_file_tag, read_table, table_path
from tripyard.sources.jdbc import derby_url, read_in_parts
from tripyard.sources.topic_stream import read_topic_steps, steps_by_column, steps_of_size
from tripyard.streaming import carried, landing, sinks, windows
from tripyard.streaming import messages as msg

BROKER_ORDER = ["timestamp", "partition", "offset"]
# Version of the stream state layout: a new version starts from fresh checkpoints and
# sinks, because a checkpoint cannot be resumed by a query whose logic has changed.
STATE_VERSION = "v5"


def _dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return shared_dir(spark, "streams", STATE_VERSION, folder_tag(data_dir), *parts)


def _stream_dir(spark: SparkSession, data_dir: str, table: str, *parts: str) -> str:
    """Folder of a stream's results and checkpoint, one per version of the topic dump.

    New files added to the dump continue the stream; a replaced dump starts a new one.
    """
    return _dir(spark, data_dir, first_file_tag(spark, table_path(data_dir, table)), *parts)


def _topic(spark: SparkSession, data_dir: str, table: str, topic: str | None, stream: bool = False, servers: str | None = None) -> DataFrame:
    """Records of a topic: from the broker at ``servers``, or else from its dump."""
    configure(spark)
    if servers:
        return msg.read_topic(spark, servers, topic, stream=stream)
    return msg.read_topic_dump(spark, table_path(data_dir, table), topic, stream=stream)


def _publish(spark: SparkSession, messages: DataFrame, topic: str, servers: str | None, binary: bool = False) -> DataFrame:
    """Write messages to a topic once and return them: what the log holds, or with a broker,
    the messages as they were sent."""
    folder = fresh_dir(spark, "topics")
    msg.write_messages(messages, topic, servers, folder)
    out = messages if servers else spark.read.parquet(f"{folder}/topic={topic}")
    return out.select(*[F.col(c) if binary else F.col(c).cast("string").alias(c) for c in ("key", "value")])


# Publishing ------------------------------------------------------------------------

def publish_rides_delimited(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Every yellow trip as a delimited message keyed by vendor."""
    rides = read_table(configure(spark), data_dir, "yellow_trips")
    messages = msg.encode_delimited(rides, "VendorID", msg.ride_delimited_fields())
    return _publish(spark, messages, "rides_csv", servers)


def publish_rides_json(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Every yellow trip as JSON keyed by pickup location."""
    rides = read_table(configure(spark), data_dir, "yellow_trips")
    return _publish(spark, msg.encode_json_rides(rides), "rides_json", servers)


def publish_rides_avro(spark: SparkSession, data_dir: str, key_schema_id: int = 16, value_schema_id: int = 17,
                       servers: str | None = None) -> DataFrame:
    """Five typed yellow ride fields as registry-framed Avro keyed by vendor."""
    rides = read_table(configure(spark), data_dir, "yellow_trips")
    return _publish(spark, msg.encode_avro_rides(rides, key_schema_id, value_schema_id), "rides_avro", servers, binary=True)


def publish_green_trips_json(spark: SparkSession, data_dir: str, month: str = "2019-10",
                             servers: str | None = None) -> DataFrame:
    """One month of green trips as unkeyed JSON; the write completes before returning."""
    green = read_table(configure(spark), data_dir, "green_trips").where(F.col("source_file").contains(month))
    return _publish(spark, msg.encode_json_green(green), "green-trips", servers)


# Decoding --------------------------------------------------------------------------

def decode_delimited_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited ride messages typed by position, each record once."""
    return msg.decode_delimited(msg.distinct_records(_topic(spark, data_dir, "ride_messages", "rides_csv")))


def decode_json_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON ride messages typed by field name, each record once."""
    return msg.decode_json_rides(msg.distinct_records(_topic(spark, data_dir, "ride_messages", "rides_json")))


def decode_avro_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed Avro ride keys and values, each record once; empty values skipped."""
    return msg.decode_avro_rides(msg.distinct_records(_topic(spark, data_dir, "ride_messages", "rides_avro")))


# Streams ---------------------------------------------------------------------------

def _ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delimited ride once, however late its record arrives.  The state keeps the id of
    each record, since a copy may come at any time."""
    return msg.decode_delimited(msg.distinct_records(_topic(spark, data_dir, "ride_messages", "rides_csv", stream=True)))


def run_stream(query_builder, checkpoint: str, trigger: dict | None = None):
    """Start a stream writer with its own checkpoint and wait for it.

    The default ``availableNow`` trigger processes everything available and stops; a
    ``processingTime`` trigger keeps running until stopped.  A rerun with the same
    checkpoint resumes after the last committed batch.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_vendor_running_count(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Running count of ride messages per vendor; each update re-emits the whole result."""
    counts = windows.running_count(_ride_stream(spark, data_dir), ["vendor_id"])
    out = _stream_dir(spark, data_dir, "ride_messages", "vendor_running_count")
    run_stream(counts.writeStream.outputMode("complete").foreachBatch(sinks.parquet_snapshot(f"{out}/result")),
         f"{out}/checkpoint", trigger)
    return sinks.latest_snapshot(spark, f"{out}/result")


def _count_panes(spark: SparkSession, data_dir: str, out: str, trigger: dict | None, publish=None, servers: str | None = None) -> carried.Carried:
    """Count delimited rides per five minutes and vendor, and hand changed windows to ``publish``."""
    rides = msg.decode_delimited(_topic(spark, data_dir, "ride_messages", "rides_csv", stream=True, servers=servers)).withColumnRenamed("tpep_pickup_datetime", "event_time")
    state = carried.Carried(spark, f"{out}/state")
    run_stream(rides.writeStream.foreachBatch(carried.pane_counts_sink(state, "10 minutes", "5 minutes", publish)), f"{out}/checkpoint", trigger)
    return state


def stream_vendor_sliding_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Rides per vendor in 10-minute windows sliding every 5 minutes, without a lateness limit.

    The stream counts per five minutes, and windows are added up when they are read.
    """
    panes = _count_panes(spark, data_dir, _stream_dir(spark, data_dir, "ride_messages", "vendor_sliding_counts"), trigger)
    return carried.sliding_totals(panes.all("panes", carried.PANES), "10 minutes", "5 minutes")


def _encode_window_counts(df: DataFrame) -> DataFrame:
    return msg.encode_delimited(df, "vendor_id", [
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
        F.col("vendor_id"), F.col("count"),
    ])


def stream_ride_counts_to_topic(spark: SparkSession, data_dir: str, trigger: dict | None = None, servers: str | None = None) -> DataFrame:
    """Sliding per-vendor counts published as delimited messages, whenever they change.

    With ``servers``, rides come from the broker's topic and counts go to another one; the
    message log keeps a copy.  The returned view of the topic keeps the last message per key and
    window, as a compacted topic would.
    """
    out = _stream_dir(spark, data_dir, "ride_messages", "ride_counts_topic", *["broker"] * bool(servers))
    log = sinks.message_log(f"{out}/log", "ride_counts", _encode_window_counts)

    def publish(counts: DataFrame, batch_id: int) -> None:
        log(counts, batch_id)
        if servers:
            msg.write_messages(_encode_window_counts(counts), "ride_counts", servers)

    _count_panes(spark, data_dir, out, trigger, publish, servers)
    log = spark.read.parquet(f"{out}/log/topic=ride_counts")
    window = F.substring_index("value", ", ", 2)
    return log.groupBy("key", window.alias("_w")).agg(F.max_by("value", "batch_id").alias("value")).select("key", "value")


def stream_distinct_vendors(spark: SparkSession, data_dir: str, query_name: str | None = None) -> DataFrame:
    """Distinct vendors seen in the ride stream, as a live in-memory table."""
    name = query_name or f"distinct_vendors_{STATE_VERSION}_{folder_tag(data_dir)}"
    vendors = _ride_stream(spark, data_dir).where(F.col("vendor_id").isNotNull()).select("vendor_id") \
        .dropDuplicates(["vendor_id"])
    query = vendors.writeStream.format("memory").queryName(name).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.sql(f"SELECT vendor_id FROM {name}")


def land_ride_topics(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """The three ride topics in one typed table, and incomplete rides in a second one."""
    records = msg.distinct_records(_topic(spark, data_dir, "ride_messages", None, stream=True))
    out = _stream_dir(spark, data_dir, "ride_messages", "landed_rides")
    run_stream(records.writeStream.foreachBatch(landing.ride_landing_sink(out)), f"{out}/checkpoint", trigger)
    return landing.landed_rides(spark, out)


def _database(spark: SparkSession, data_dir: str, url: str | None, table: str) -> str:
    return url or derby_url(_stream_dir(spark, data_dir, table, "database"), "events")


def stream_event_copy(spark: SparkSession, data_dir: str, url: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Test events copied into a database table with typed columns, once per record."""
    url = _database(spark, data_dir, url, "event_messages")
    records = _topic(spark, data_dir, "event_messages", None, stream=True)
    events = msg.decode_events(records).drop("timestamp")
    out = _stream_dir(spark, data_dir, "event_messages", "event_copy")
    run_stream(events.writeStream.foreachBatch(sinks.keyed_insert(url, "events_copy", ["partition", "offset"])),
         f"{out}/checkpoint", trigger)
    return read_in_parts(spark, url, "events_copy", "offset").select("partition", "offset", "test_data", "event_timestamp")


def stream_green_trip_copy(spark: SparkSession, data_dir: str, url: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Green trip messages copied into a database table, once per record."""
    url = _database(spark, data_dir, url, "green_trip_messages")
    records = _topic(spark, data_dir, "green_trip_messages", None, stream=True)
    trips = msg.decode_green_trips(records).drop("timestamp")
    out = _stream_dir(spark, data_dir, "green_trip_messages", "green_trip_copy")
    run_stream(trips.writeStream.foreachBatch(sinks.keyed_insert(url, "green_trips_copy", ["partition", "offset"])),
         f"{out}/checkpoint", trigger)
    return read_in_parts(spark, url, "green_trips_copy", "offset")


def tumbling_event_counts_stream(spark: SparkSession, records: DataFrame, url: str, table: str,
                                 checkpoint: str, trigger: dict | None = None):
    """The live job: events per one-minute window and test value with a 1-second
    watermark, upserted into a table keyed on (event_hour, test_data) every trigger."""
    decoded = msg.decode_events(records).where(F.col("event_timestamp").isNotNull())
    events = windows.with_event_time(decoded, "event_timestamp", F.col("event_timestamp"), "1 second")
    counts = windows.tumbling_count(events, "event_timestamp", "test_data", "1 minute")
    builder = counts.writeStream.outputMode("update").foreachBatch(
        sinks.keyed_upsert(url, table, ["event_hour", "test_data"]))
    return run_stream(builder, checkpoint, trigger or {"processingTime": "10 seconds"})


def dropped_by_watermark(query) -> int:
    """Rows a finished or running stream dropped for arriving behind its watermark,
    summed over the progress reports Spark keeps for the query."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


def _replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    records = msg.distinct_records(_topic(spark, data_dir, "event_messages", None))
    events = msg.decode_events(records).where(F.col("event_timestamp").isNotNull())
    return windows.tumbling_late_flags(events, "event_timestamp", BROKER_ORDER, "1 minute", 1.0)


def stream_tumbling_event_counts(spark: SparkSession, data_dir: str, url: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-minute event counts by test value, dropping events behind a 1-second watermark that
    rises record by record in broker order, upserted into a keyed database table.

    A later run reads new records only: the watermark and the open windows carry on.
    """
    url = _database(spark, data_dir, url, "event_messages")
    events = msg.decode_events(_topic(spark, data_dir, "event_messages", None, stream=True)).withColumnRenamed("event_timestamp", "event_time")
    out = _stream_dir(spark, data_dir, "event_messages", "event_counts")
    sink = carried.window_counts_sink(carried.Carried(spark, f"{out}/state"), url, "event_counts", order=BROKER_ORDER)
    run_stream(events.writeStream.foreachBatch(sink), f"{out}/checkpoint", trigger)
    return read_in_parts(spark, url, "event_counts", "event_hour").select("event_hour", "test_data", "num_hits")


def late_events_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dropped behind the watermark, and events kept."""
    flagged = _replayed_events(spark, data_dir)
    return flagged.agg(F.count_if(F.col("late")).alias("dropped"), F.count_if(~F.col("late")).alias("kept"))


def _timed_trips(records: DataFrame, *more: str) -> DataFrame:
    """Decoded green trips with their dropoff as event time, null where it doesn't parse."""
    return msg.decode_green_trips(records, *more).withColumn(
        "event_time", F.try_to_timestamp(F.col("lpep_dropoff_datetime"), F.lit("yyyy-MM-dd HH:mm:ss")))


def _route_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    records = msg.distinct_records(_topic(spark, data_dir, "green_trip_messages", None))
    trips = _timed_trips(records).where(F.col("event_time").isNotNull())
    marked = windows.replay_watermark(trips, "event_time", BROKER_ORDER, 5.0)
    on_time = marked.where(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
    return session_summaries(on_time, ["PULocationID", "DOLocationID"], "event_time", 300, "trip_distance")


def route_sessions_stream(records: DataFrame, url: str, table: str, checkpoint: str, trigger: dict | None = None):
    """The live job: sessions per route on dropoff time, 5-second watermark, closed
    sessions appended to a database table (append mode emits a session once it closes)."""
    trips = _timed_trips(records).where(F.col("event_time").isNotNull()).withWatermark("event_time", "5 seconds")
    sessions = windows.session_stats(trips, ["PULocationID", "DOLocationID"], "event_time", "5 minutes", "trip_distance")
    builder = sessions.writeStream.outputMode("append").foreachBatch(
        sinks.keyed_insert(url, table, ["PULocationID", "DOLocationID", "session_start"]))
    return run_stream(builder, checkpoint, trigger or {"processingTime": "10 seconds"})


def _session_input(records: DataFrame, *more: str) -> DataFrame:
    return _timed_trips(records, *more).select("partition", "offset", "timestamp", "PULocationID", "DOLocationID", "event_time",
                                        F.col("trip_distance").cast("double").alias("distance"), *more)


def stream_route_sessions(spark: SparkSession, data_dir: str, url: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Route sessions of green trips: closed ones are appended to a database table, and the
    result adds those still open.

    The watermark rises record by record in broker order.  A later run reads new records
    only, and open sessions carry on.
    """
    url = _database(spark, data_dir, url, "green_trip_messages")
    out = _stream_dir(spark, data_dir, "green_trip_messages", "route_sessions")
    state = carried.Carried(spark, f"{out}/state")
    trips = _session_input(_topic(spark, data_dir, "green_trip_messages", None, stream=True))
    run_stream(trips.writeStream.foreachBatch(carried.route_sessions_sink(state, url, "route_sessions", order=BROKER_ORDER)),
               f"{out}/checkpoint", trigger)
    still_open = carried.session_rows(state.latest("sessions", carried.SESSIONS).where("NOT closed"), 300)
    return read_in_parts(spark, url, "route_sessions", "session_start").unionByName(still_open)


def run_steps(query_builder, checkpoint: str) -> None:
    """Run a stream over planned steps, one step per micro-batch, until all are done."""
    query = query_builder.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def route_sessions_by_batch(spark: SparkSession, path: str, out: str, url: str, table: str = "live_route_sessions") -> DataFrame:
    """Route sessions of a topic whose records say in which ``batch`` they arrived.

    Every batch is one micro-batch.  A session is emitted once, with the batch that closed it,
    also if the stream stops and starts again in between.
    """
    received = spark.read.parquet(path)
    records = read_topic_steps(spark, path, steps_by_column(received, "batch"), f"{fresh_dir(spark, 'plans')}/steps")
    numbers = F.broadcast(received.select("batch").distinct().withColumn("step", F.row_number().over(Window.orderBy("batch")) - 1))  # a row per batch
    trips = _session_input(records, "step")
    sink = carried.route_sessions_sink(carried.Carried(spark, f"{out}/state"), url, table, closing_column="step")
    run_steps(trips.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    closed = read_in_parts(spark, url, table, "session_start")
    return closed.join(numbers, closed.closed_in_batch == numbers.step).drop("closed_in_batch", "step").withColumnRenamed("batch", "closed_in_batch")


def stream_route_sessions_live(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Route sessions of one live day of green trips, each emitted once, when it has closed."""
    url = _database(configure(spark), data_dir, url, "green_trip_batches")
    return route_sessions_by_batch(spark, table_path(data_dir, "green_trip_batches"), _stream_dir(spark, data_dir, "green_trip_batches", "live_sessions"), url)


def replay_events_from_time(spark: SparkSession, data_dir: str, start_time: str = "2026-11-02 15:00:00", batch_size: int = 4000) -> DataFrame:
    """Replay the event topic from a broker time (UTC) in batches of bounded size.

    Each partition starts at its first record from that time on.  Every batch writes its decoded
    events and its ledger rows to folders of its own, so a repeated batch adds nothing.
    Returns the ledger: the offsets that each batch covered in each partition.
    """
    path = table_path(data_dir, "event_messages")
    starting = F.col("timestamp") >= F.lit(start_time).cast("timestamp")
    run = f"from-{''.join(c for c in start_time if c.isdigit())}-by-{batch_size}"
    out = _stream_dir(configure(spark), data_dir, "event_messages", "replays", run)
    return replay_in_steps(spark, path, steps_of_size(spark.read.parquet(path), batch_size, starting), out)


def replay_in_steps(spark: SparkSession, path: str, steps: DataFrame, out: str) -> DataFrame:
    """Write the decoded events of every planned step to ``out`` and return the ledger of offsets."""
    records = read_topic_steps(spark, path, steps, f"{fresh_dir(spark, 'plans')}/steps")
    schema = "partition int, first_offset long, last_offset long, records long, decoded long, batch long"

    def write(batch: DataFrame, batch_id: int) -> None:
        events = f"{out}/events/batch={batch_id}"
        msg.decode_events(batch).drop("timestamp").write.mode("overwrite").parquet(events)
        spark.read.parquet(events).groupBy("partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"),
            F.count("event_timestamp").alias("decoded")).coalesce(1).write.mode("overwrite").parquet(f"{out}/ledger/batch={batch_id}")

    if steps.isEmpty():
        return spark.createDataFrame([], schema)
    run_steps(records.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return spark.read.schema(schema).parquet(f"{out}/ledger").select("batch", *schema.replace(" int", "").replace(" long", "").split(", ")[:-1])


def longest_session_streak(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` route sessions with the most trips."""
    sessions = _route_sessions(spark, data_dir)
    order = [F.col("trip_count").desc(), F.col("session_start"), F.col("PULocationID"), F.col("DOLocationID")]
    return top_k(sessions, order, k).select("position", "PULocationID", "DOLocationID", "session_start", "trip_count")
