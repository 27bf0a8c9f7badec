"""A saved play history that new export uploads are merged into, month by month.

The history is kept in one folder per month. Merging uploads reads and rewrites only the months that
their plays fall into; the files of all other months stay as they are. A ledger names the folder that
counts for each month and the uploads merged so far, so merging the same uploads again does nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import fits_broadcast
from encore.operators.patterns import basic_stats
from encore.operators.prepare import kept_plays, most_alike
from encore.operators.sessions import CROWD_PLAYS
from encore.plans import inputs
from encore.session import work_dir
from encore.sources import history as hist
from encore.sources import ledger
from encore.tables import read_table

#: Rows that agree in these are copies of one play; many exports lack the track id.
PLAY_KEY = ["listener_id", "end_time", "artist_name", "track_name", "ms_played"]
HISTORY_COLUMNS = ("listener_id bigint, end_time timestamp_ntz, artist_name string, track_name string, ms_played bigint, "
                   "track_id string, in_history boolean, uploads bigint")
#: A month is written by at most so many tasks, each into one file.
MONTH_SLICES = 16
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _months(plays: DataFrame) -> list[str]:
    """The month folders that the plays fall into; there are twelve a year, and one without a time."""
    rows = plays.select(F.year("end_time").alias("y"), F.month("end_time").alias("m")).distinct().collect()
    return sorted(f"year={_NO_MONTH if r.y is None else r.y}/month={_NO_MONTH if r.m is None else r.m}" for r in rows)


def _copies_joined(plays: DataFrame, *within: str) -> DataFrame:
    """One row per play, from rows that each stand for some copies of it; all copies agree in ``within``."""
    return plays.groupBy(*within, *PLAY_KEY).agg(F.min("track_id").alias("track_id"), F.max("in_history").alias("in_history"),
                                                 F.sum("uploads").alias("uploads"))


def _month() -> dict[str, Column]:
    return {"year": F.year("end_time"), "month": F.month("end_time")}


def _each_play_once(plays: DataFrame) -> DataFrame:
    """Join the copies of each play, and add its ``year`` and ``month``.

    Copies meet in slices of their month, from which files can be written as they are, so plays are
    shuffled once. Only where very many rows are alike are they joined before they meet.
    """
    if most_alike(plays, "listener_id", F.date_trunc("hour", "end_time")) > CROWD_PLAYS:
        plays = _copies_joined(plays)
    place = {**_month(), "_slice": F.pmod(F.xxhash64("listener_id"), F.lit(MONTH_SLICES))}
    return _copies_joined(plays.withColumns(place).repartition(*place), *place).drop("_slice")


def _save(plays: DataFrame, path: str) -> None:
    (plays.sortWithinPartitions("year", "month", "listener_id", "end_time")
     .write.mode("errorifexists").partitionBy("year", "month").parquet(path))


def _read(spark: SparkSession, store: str, months: dict[str, str]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], HISTORY_COLUMNS)
    return spark.read.schema(HISTORY_COLUMNS).parquet(*(os.path.join(store, "plays", run, month) for month, run in sorted(months.items())))


def read_history_store(spark: SparkSession, store: str) -> DataFrame:
    """The history kept in ``store``: each play once, whether the first history held it, and the
    number of uploads that did."""
    return _read(spark, store, (ledger.latest(spark, store) or {"months": {}})["months"])


def start_history_store(plays: DataFrame, store: str) -> None:
    """Save ``plays`` as the history that later uploads are merged into, copies joined."""
    spark, run = plays.sparkSession, uuid.uuid4().hex
    if ledger.latest(spark, store):
        raise ValueError(f"{store} already holds a history")
    rows = plays.select(*PLAY_KEY, "track_id", F.lit(True).alias("in_history"), F.lit(0).cast("bigint").alias("uploads"))
    _save(_each_play_once(rows), os.path.join(store, "plays", run))
    ledger.record(spark, store, {"months": dict.fromkeys(_months(plays), run), "runs": []})


def merge_uploads(uploads: DataFrame, store: str) -> list[str]:
    """Merge the ``*History*.json`` uploads that are new to ``store`` into its history.

    Corrupt uploads load nothing and are saved whole under ``quarantine``. Returns the months that
    were written anew; without new uploads nothing is written. A play takes the least track id
    among its copies.
    """
    spark, run = uploads.sparkSession, uuid.uuid4().hex
    state = ledger.latest(spark, store) or {"months": {}, "runs": []}
    taken = hist.take_history_uploads(uploads)
    if state["runs"]:
        merged = spark.read.parquet(*(os.path.join(store, "uploads", r) for r in state["runs"]))
        taken = taken.join(merged, "upload_id", "left_anti").select(*taken.columns)
    parsed = hist.parse_bodies(taken).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if parsed.isEmpty():
            return []
        records = hist.loaded_records(parsed)
        months = _months(records)
        if months:
            held = _read(spark, store, {m: r for m, r in state["months"].items() if m in months})
            fresh = records.groupBy(*PLAY_KEY).agg(F.min("track_id").alias("track_id"), F.lit(False).alias("in_history"),
                                                   F.countDistinct("upload_id").alias("uploads"))
            # Only plays of a listener and month that the uploads hold too can have copies there.
            # A struct is equal where its fields are, nulls too.
            place = F.struct("listener_id", F.date_trunc("month", "end_time")).alias("_place")
            shared = records.select(place).distinct()
            if fits_broadcast(shared):
                held, shared = held.withColumn("_place", place), F.broadcast(shared)
                alone = held.join(shared, "_place", "left_anti").drop("_place").withColumns(_month())
                held = held.join(shared, "_place", "left_semi").drop("_place")
                merged = _each_play_once(held.unionByName(fresh)).unionByName(alone)
            else:
                merged = _each_play_once(held.unionByName(fresh))
            _save(merged, os.path.join(store, "plays", run))
        corrupt = parsed.where("is_corrupt").select("upload_id")
        taken.join(corrupt, "upload_id", "left_semi").select(*taken.columns).write.parquet(os.path.join(store, "quarantine", run))
        parsed.select("upload_id").distinct().write.parquet(os.path.join(store, "uploads", run))
    finally:
        parsed.unpersist()
    ledger.record(spark, store, {"months": state["months"] | dict.fromkeys(months, run), "runs": [*state["runs"], run]})
    return months


def merge_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved play history after merging all uploads into it, each play once."""
    store = work_dir(spark, "history")
    start_history_store(inputs.plays(spark, data_dir), store)
    merge_uploads(read_table(spark, data_dir, "history_files"), store)
    return read_history_store(spark, store)


def sound_records_cte(taken: str) -> str:
    """CTE ``loaded``: the typed records of all uploads that meet ``taken`` and are sound as a whole."""
    return rf"""
u AS (SELECT upload_id, listener_id, file_name, try(CAST(json(body) AS JSON)) AS doc FROM history_files WHERE {taken}),
a AS (SELECT * EXCLUDE doc, CASE WHEN json_type(doc) = 'ARRAY' THEN doc WHEN json_type(doc) = 'OBJECT' THEN json_array(doc) END AS arr FROM u),
r AS (SELECT * EXCLUDE arr, unnest(CAST(arr AS JSON[])) AS rec FROM a WHERE arr IS NOT NULL),
bad AS (SELECT upload_id FROM r
        WHERE json_type(rec) <> 'OBJECT'
           OR (json_extract(rec, '$.msPlayed') IS NOT NULL AND json_type(rec, '$.msPlayed') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
           OR (json_extract_string(rec, '$.endTime') IS NOT NULL AND (try_cast(json_extract_string(rec, '$.endTime') AS TIMESTAMP) IS NULL
               OR NOT regexp_full_match(json_extract_string(rec, '$.endTime'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')))),
loaded AS (SELECT upload_id, listener_id, file_name, try_cast(json_extract_string(rec, '$.endTime') AS TIMESTAMP) AS end_time,
                  json_extract_string(rec, '$.artistName') AS artist_name, json_extract_string(rec, '$.trackName') AS track_name,
                  try_cast(json_extract_string(rec, '$.msPlayed') AS BIGINT) AS ms_played, json_extract_string(rec, '$.trackId') AS track_id
           FROM r WHERE upload_id NOT IN (SELECT upload_id FROM bad))"""


MERGE_NEW_EXPORTS_SQL = f"""
WITH {sound_records_cte("file_name LIKE '%History%.json'")},
both_sides AS (SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id, NULL AS upload_id, true AS in_history FROM plays
               UNION ALL SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id, upload_id, false FROM loaded)
SELECT listener_id, end_time, artist_name, track_name, ms_played, min(track_id) AS track_id, bool_or(in_history) AS in_history,
       count(DISTINCT upload_id) AS uploads
FROM both_sides GROUP BY 1, 2, 3, 4, 5"""


def single_export_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic statistics of each uploaded ``.json`` file on its own; files without a kept play have none."""
    uploads = hist.take_json_uploads(read_table(spark, data_dir, "history_files"), exclude=())
    records = hist.loaded_records(hist.parse_bodies(uploads), hist.UPLOAD_META)
    return basic_stats(kept_plays(records), keys=hist.UPLOAD_META)


SINGLE_EXPORT_STATS_SQL = f"""
WITH {sound_records_cte("file_name LIKE '%.json'")},
k AS (SELECT upload_id, listener_id, file_name, count(*) AS total_songs_played, count(DISTINCT track_name) AS unique_tracks,
             count(DISTINCT artist_name) AS unique_artists, sum(ms_played) / 3600000.0 AS total_listening_hours,
             CAST(floor((epoch_us(max(end_time)) - epoch_us(min(end_time))) / 86400000000) AS BIGINT) AS date_range_days,
             CAST(min(end_time) AS DATE) AS start_date, CAST(max(end_time) AS DATE) AS end_date
      FROM loaded WHERE ms_played > 30000 AND end_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN date_range_days > 0 THEN total_listening_hours / date_range_days ELSE 0.0 END AS avg_daily_hours FROM k"""
