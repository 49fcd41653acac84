"""Download attempts: acceptance, tries and their outcome, and reports over the attempt log.

A try of a shard is a run of attempts from one ``attempt = 1`` row up to the next, by start
time; it succeeds when one of its attempts 1 to 3 is accepted. An attempt is accepted when
nothing was thrown and the Content-Type equals ``application/octet-stream`` exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpress.functions.fetch import ACCEPTED_CONTENT_TYPES, is_accepted, rejection_reason

MAX_ATTEMPTS = 3


def distinct_attempts(log: DataFrame) -> DataFrame:
    """The attempt log with rows repeated under one attempt_id counted once."""
    return log.dropDuplicates(["attempt_id"])


def accept_responses(log: DataFrame,
                     content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Per attempt: accepted, and the reason (``ok``, ``error`` or ``content_type``)."""
    return distinct_attempts(log).select(
        "attempt_id", "name", "attempt",
        is_accepted(F.col("error"), F.col("content_type"), content_types).alias("accepted"),
        rejection_reason(F.col("error"), F.col("content_type"), content_types).alias("reason"))


def accepted_names(made: DataFrame, sizes: DataFrame | None = None,
                   content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Names with an accepted attempt. With ``sizes`` (name, size_bytes), a body of another length
    than listed is not accepted, unless either is unknown."""
    good = made.where(is_accepted(F.col("error"), F.col("content_type"), content_types))
    if sizes is not None:
        listed = sizes.groupBy("name").agg(F.max("size_bytes").alias("listed"))
        good = good.join(listed, "name", "left").where(F.coalesce(F.col("bytes") == F.col("listed"), F.lit(True)))
    return good.select("name").distinct()


def tries(log: DataFrame, content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Attempts numbered into tries: adds try_no (from 1, null before a name's first
    ``attempt = 1`` row) and accepted. The window runs per shard name, whose attempts are few."""
    per_name = Window.partitionBy("name").orderBy("started_at", "attempt", "attempt_id")
    opens = F.when(F.col("attempt") == 1, F.lit(1)).otherwise(F.lit(0))
    numbered = (distinct_attempts(log)
                .withColumn("accepted", is_accepted(F.col("error"), F.col("content_type"),
                                                    content_types))
                .withColumn("try_no", F.sum(opens).over(
                    per_name.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return numbered.withColumn("try_no", F.when(F.col("try_no") > 0, F.col("try_no")))


def try_outcomes(log: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                 content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """One row per try: first_started_at, attempts_made (the first accepted attempt number,
    else the highest up to ``max_attempts``) and accepted."""
    t = tries(log, content_types).where(F.col("try_no").isNotNull())
    counted = F.col("attempt").between(1, max_attempts)
    first_ok = F.min_by("attempt", F.when(F.col("accepted") & counted,
                                          F.struct("started_at", "attempt", "attempt_id")))
    return (t.groupBy("name", "try_no").agg(
        F.min(F.when(F.col("attempt") == 1, F.col("started_at"))).alias("first_started_at"),
        first_ok.alias("first_ok"),
        F.max(F.when(counted, F.col("attempt"))).alias("highest"))
        .select("name", "try_no", "first_started_at",
                F.coalesce("first_ok", "highest").cast("int").alias("attempts_made"),
                F.col("first_ok").isNotNull().alias("accepted")))


def shard_fetch_report(log: DataFrame,
                       content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Per shard: tries, attempts, bytes, time spent, whether any attempt was accepted and when
    the latest accepted one started."""
    a = distinct_attempts(log).withColumn(
        "accepted", is_accepted(F.col("error"), F.col("content_type"), content_types))
    return a.groupBy("name").agg(
        F.count_if(F.col("attempt") == 1).cast("long").alias("n_tries"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0)).cast("long").alias("total_elapsed_ms"),
        F.bool_or("accepted").alias("ever_accepted"),
        F.max(F.when(F.col("accepted"), F.col("started_at"))).alias("last_accepted_at"))


def mirror_health(log: DataFrame, mirrors: DataFrame,
                  content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Per mirror and UTC day: attempts, accepted, errors, acceptance rate and mean time.
    Mirrors without attempts give one row with a null day."""
    a = distinct_attempts(log).withColumn(
        "accepted", is_accepted(F.col("error"), F.col("content_type"), content_types))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000))
                                    .cast("int"))
    daily = a.groupBy("mirror_id", utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if("accepted").cast("long").alias("n_accepted"),
        F.count_if(F.col("error").isNotNull()).cast("long").alias("n_errors"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"))
    joined = mirrors.select("mirror_id", "label").join(daily, "mirror_id", "left")
    n = F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long")
    return joined.select(
        "mirror_id", "label", "day", n.alias("n_attempts"),
        F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
        F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
        F.when(n > 0, F.col("n_accepted") / n).alias("accept_rate"),
        "mean_elapsed_ms")


def error_summary(log: DataFrame,
                  content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Rejected attempts per cause and mirror: the exception type before the first colon, or
    ``content_type:<value>``."""
    a = distinct_attempts(log).where(
        ~is_accepted(F.col("error"), F.col("content_type"), content_types))
    cause = (F.when(F.col("error").isNotNull(), F.substring_index("error", ":", 1))
             .otherwise(F.concat(F.lit("content_type:"),
                                 F.coalesce("content_type", F.lit("null")))))
    return a.groupBy(cause.alias("cause"), "mirror_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("name").alias("n_names"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"))


def late_rows(log: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Attempts logged more than ``slack_seconds`` after they ended, with the delay in whole
    seconds."""
    a = distinct_attempts(log)
    end_us = F.unix_micros("started_at") + F.col("elapsed_ms") * 1000
    late_us = F.unix_micros("logged_at") - end_us
    return (a.where(late_us > F.lit(slack_seconds * 1_000_000))
            .select("attempt_id", "name", "started_at", "logged_at",
                    F.floor(late_us / F.lit(1_000_000)).cast("long").alias("delay_s")))


def verify_sizes(log: DataFrame, manifest: DataFrame,
                 content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Accepted downloads against the listed size: ``match``, ``mismatch`` or ``unknown``."""
    ok = distinct_attempts(log).where(is_accepted(F.col("error"), F.col("content_type"),
                                                  content_types))
    sizes = manifest.select("name", F.col("size_bytes").alias("listed_size"))
    verdict = (F.when(F.col("bytes").isNull() | F.col("listed_size").isNull(), F.lit("unknown"))
               .when(F.col("bytes") == F.col("listed_size"), F.lit("match"))
               .otherwise(F.lit("mismatch")))
    return (ok.join(sizes, "name", "left")
            .select("attempt_id", "name", "bytes", "listed_size", verdict.alias("verdict")))


def size_drift(entries: DataFrame, manifest: DataFrame, log: DataFrame,
               content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Per listed shard: how its listed size moved across listings, and whether accepted
    downloads match the size listed now."""
    listed = entries.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("size_bytes").alias("n_sizes"),
        F.min("size_bytes").alias("min_size"),
        F.max("size_bytes").alias("max_size"))
    ok = distinct_attempts(log).where(is_accepted(F.col("error"), F.col("content_type"),
                                                  content_types))
    fetched = ok.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_accepted"),
        F.max_by("bytes", F.struct("started_at", "attempt_id")).alias("last_accepted_bytes"))
    current = manifest.select("name", F.col("size_bytes").alias("latest_size"))
    drift = ((F.col("n_sizes") > 1)
             | F.coalesce(F.col("last_accepted_bytes") != F.col("latest_size"), F.lit(False)))
    return (listed.join(current, "name").join(fetched, "name", "left")
            .select("name", "n_listings", "n_sizes", "min_size", "max_size", "latest_size",
                    F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
                    "last_accepted_bytes", drift.alias("drifted")))
