"""Music tracks: Bronze ingest, thirteen row rules plus uniqueness, Silver, Gold.

Artists are heavily skewed; the Gold reports are grouped aggregates (partial
aggregation per task) and the top-k cuts are take-ordered operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.operators.clusters import clusters
from stratum.operators.dedupe import first_per_key, repeat_summary
from stratum.operators.neighbours import nearest
from stratum.operators.topk import top_groups
from stratum.plans.jobs import Job, gated_layer, gated_rows, profile_and_audit
from stratum.sources.readers import read_csv, read_table

JOB = "tracks"
GATE_THRESHOLD = 0.05
CSV_SCHEMA = """
    _c0 bigint, artist_name string, track_name string, track_id string, popularity int, year int, genre string,
    danceability double, energy double, key int, loudness double, mode int, speechiness double,
    acousticness double, instrumentalness double, liveness double, valence double, tempo double,
    duration_ms int, time_signature int"""
LATEST_YEAR = 2024
INDEX_COLUMNS = ("_c0", "Unnamed: 0")


def row_rules(latest_year: int = LATEST_YEAR) -> list[dq.Rule]:
    """The thirteen row rules, in audit order; each is true for a bad row."""
    return [
        dq.not_blank("track_id", "track_id_missing"),
        dq.not_blank("artist_name", "artist_name_missing"),
        dq.not_blank("genre", "genre_missing"),
        dq.not_null("popularity", "popularity_null"),
        dq.not_null("year", "year_null"),
        dq.within("popularity", 0, 100, "popularity_range"),
        dq.within("year", 1900, latest_year, "year_range"),
        dq.check("duration_ms_negative", F.col("duration_ms") < 0),
        dq.within("duration_ms", 30_000, 3_600_000, "duration_ms_range"),
        dq.within("danceability", 0, 1, "danceability_range"),
        dq.within("energy", 0, 1, "energy_range"),
        dq.within("valence", 0, 1, "valence_range"),
        dq.check("duration_check", F.col("duration_ms") < F.col("popularity") * F.lit(1000)),
    ]


# What a track sounds like, each from 0 to 1.
SOUND = ["danceability", "energy", "valence", "speechiness", "acousticness", "instrumentalness", "liveness"]
STYLES = 8
KEY_CHECKS = [dq.KeyCheck("unique_track_id", "track_id")]


def raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "music_tracks")


def ingest(job: Job, raw: DataFrame) -> DataFrame:
    return job.store(raw.withColumn("ingested_at", job.stamp()), "bronze")


def clean(passed: DataFrame) -> DataFrame:
    """One row per track id (smallest export index), index dropped, types fixed."""
    index = next((c for c in INDEX_COLUMNS if c in passed.columns), None)
    deduped = first_per_key(passed, ["track_id"], [index] if index else [])
    out = deduped.drop(*INDEX_COLUMNS).dropna(subset=["track_id", "popularity", "artist_name"])
    return out.withColumns({
        "popularity": F.col("popularity").cast("int"),
        "duration_ms": F.col("duration_ms").cast("int"),
        "duration_min": F.col("duration_ms").cast("int") / F.lit(60_000.0),
    })


def silver_layer(job: Job, bronze: DataFrame) -> DataFrame:
    return gated_layer(job, bronze, row_rules(), GATE_THRESHOLD, clean, key_checks=KEY_CHECKS)


def _silver(spark: SparkSession, data_dir: str) -> tuple[Job, DataFrame]:
    """Audited and gated Silver rows of this run, derived from the raw rows and not stored."""
    job = Job(spark, JOB, source=data_dir)
    bronze = raw_tracks(spark, data_dir).withColumn("ingested_at", job.stamp())
    return job, gated_rows(job, bronze, row_rules(), GATE_THRESHOLD, clean, key_checks=KEY_CHECKS)


def top_artists_of(silver: DataFrame, min_tracks: int = 10, k: int = 20) -> DataFrame:
    return top_groups(
        silver, "artist_name",
        [F.avg("popularity").alias("avg_popularity"), F.count("track_id").alias("track_count")],
        [F.col("avg_popularity").desc(), F.col("artist_name").asc()], k,
        having=F.col("track_count") >= min_tracks)


def genre_profile_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("genre").agg(
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"))


def yearly_trend_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year").agg(F.avg("popularity").alias("avg_popularity"))


# ---------------------------------------------------------------- entry points

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw track row unchanged plus ``ingested_at``; replaces Bronze."""
    return ingest(Job(spark, JOB, source=data_dir), raw_tracks(spark, data_dir))


def csv_ingest(spark: SparkSession, csv_dir: str, source: str | None = None) -> DataFrame:
    """Rows of the catalogue's CSV export plus ``ingested_at``; replaces the Bronze of ``source``."""
    return ingest(Job(spark, JOB, source=source or csv_dir), read_csv(spark, csv_dir, CSV_SCHEMA))


def dq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen row-rule audit rows and the track id uniqueness row."""
    job = Job(spark, JOB, source=data_dir)
    return profile_and_audit(job, raw_tracks(spark, data_dir), row_rules(), GATE_THRESHOLD,
                             key_checks=KEY_CHECKS).audit


def dq_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed, unknown row counts under the row rules and the 5 % gate."""
    return dq.outcome(dq.profile(raw_tracks(spark, data_dir), row_rules()), GATE_THRESHOLD)


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that failed or stayed unknown under the row rules, with rule names."""
    job = Job(spark, JOB, source=data_dir)
    return job.store(dq.quarantine(raw_tracks(spark, data_dir), row_rules()), "quarantine")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids on two or more raw rows, with row and distinct-payload counts.

    Only the rows of repeated ids are grouped by their payload.
    """
    raw = raw_tracks(spark, data_dir)
    payload = [c for c in raw.columns if c not in INDEX_COLUMNS and c != "track_id"]
    summary = repeat_summary(raw, "track_id", payload)
    return summary.select("track_id", F.col("copies").alias("row_count"),
                          F.col("distinct_rows").alias("distinct_payloads"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated Silver tracks: one per track id, duration in minutes; the stored Silver."""
    job, tracks = _silver(spark, data_dir)
    return job.store(tracks, "silver")


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty artists with the best mean popularity among those with >= 10 tracks."""
    job, tracks = _silver(spark, data_dir)
    order = [F.col("avg_popularity").desc(), F.col("artist_name").asc()]
    return job.store_sorted(top_artists_of(tracks), "top_artists", order)


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean danceability, energy and valence per genre."""
    job, tracks = _silver(spark, data_dir)
    return job.store(genre_profile_of(tracks), "genre_stats")


def similar_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every Silver track the five other tracks that sound most like it."""
    job, tracks = _silver(spark, data_dir)
    found = nearest(tracks, "track_id", SOUND, 5, lambda df, table: job.store(df, f"similar_sound/{table}"))
    return job.store(found.select(F.col("key").alias("track_id"), F.col("similar").alias("similar_track_id"),
                                  "similar_rank", "distance"), "similar_sound/result")


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity per release year, ascending."""
    job, tracks = _silver(spark, data_dir)
    return job.store_sorted(yearly_trend_of(tracks), "yearly_trends", ["year"])


def layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, audit, gate, Silver and three Gold tables; a failed gate raises."""
    job = Job(spark, JOB, source=data_dir)
    tracks = silver_layer(job, ingest(job, raw_tracks(spark, data_dir)))
    job.store_sorted(top_artists_of(tracks), "top_artists",
                     [F.col("avg_popularity").desc(), F.col("artist_name").asc()])
    job.store(genre_profile_of(tracks), "genre_stats")
    job.store_sorted(yearly_trend_of(tracks), "yearly_trends", ["year"])
    return job.counts([("bronze", "bronze"), ("audit", "dq_audit"), ("silver", "silver"),
                       ("gold", "top_artists"), ("gold", "genre_stats"), ("gold", "yearly_trends")],
                      run_logs=["dq_audit"])


def artist_rank_in_genre(spark: SparkSession, data_dir: str, top_ranks: int = 3) -> DataFrame:
    """Per genre, artists ranked by mean popularity (dense rank), top three ranks.

    The rank window runs over the (genre, artist) aggregate, whose rows per
    genre are bounded by the number of distinct artists.
    """
    _, tracks = _silver(spark, data_dir)
    per_artist = (tracks.groupBy("genre", "artist_name")
                        .agg(F.avg("popularity").alias("avg_popularity"),
                             F.count(F.lit(1)).alias("track_count")))
    rank = F.dense_rank().over(Window.partitionBy("genre").orderBy(F.col("avg_popularity").desc()))
    return (per_artist.withColumn("popularity_rank", rank.cast("int"))
                      .where(F.col("popularity_rank") <= top_ranks))


def genre_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass / fail / unknown counts of the row rules per raw genre value.

    The same single-pass profile as the audit, grouped by genre, shows which
    genres bring the failed rows.
    """
    prof = dq.profile(raw_tracks(spark, data_dir), row_rules(), by=["genre"])
    return dq.outcome(prof, GATE_THRESHOLD, by=["genre"]).drop("gate_passed")


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names that differ only by case or surrounding spaces.

    Per folded name (spaces trimmed, lower case) with more than one raw
    spelling: the number of spellings and of raw rows. Such spellings split
    the per-artist reports, which group names exactly as stored.
    """
    raw = raw_tracks(spark, data_dir).where(F.col("artist_name").isNotNull())
    folded = F.lower(F.trim(F.col("artist_name")))
    per_spelling = (raw.groupBy(folded.alias("folded_name"), "artist_name")
                       .agg(F.count(F.lit(1)).alias("rows")))
    return (per_spelling.groupBy("folded_name")
                        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
                        .where(F.col("spellings") > 1))


def sound_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver tracks in eight styles by how they sound, with the distance to their style's mean."""
    job, silver = _silver(spark, data_dir)
    found = clusters(silver.select("track_id", *SOUND), SOUND, STYLES, job.store)
    return found.select("track_id", F.col("cluster").alias("style"), "distance")
