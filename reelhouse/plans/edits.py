"""Batch edits of the warehouse and the audit log.

A change request table groups edits into batches applied in ``batch_id``
order.  Each edit is a set-based job over the whole request table: it takes
the freshly built warehouse, validates every batch (key, NULL and length
rules), rejects whole batches that break a rule, and returns the changed
table.  Parquet has no UPDATE or DELETE, so changed tables are new
DataFrames; ``apply_change_batches`` writes them to a new location together
with the log.  The table and log writes are separate writes, not one atomic
transaction.

Audit rules: a guarded film delete that is blocked by nominations logs one
FAILED row per films row of the film, and an accepted audited insert logs one
SUCCESS row; log_time is the latest request time of the row's batch and
log_id follows (batch_id, change_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.batches import resolve_in_order
from reelhouse.operators.checks import any_over_limit, repeated_within
from reelhouse.operators.keys import assign_ids
from reelhouse.plans.warehouse import Warehouse, write_all
from reelhouse.schemas import (
    DELETE_ACTION, DELETE_BLOCKED_MESSAGE, DIRECTOR_LIMITS, FAILED_STATUS, IMDB_MOVIE_COLUMNS,
    IMDB_MOVIE_LIMITS, INSERT_ACTION, MOVIE_DIRECTOR_LIMITS, NOMINEE_LIMITS, SUCCESS_STATUS,
)
from reelhouse.session import freeze

ADD_MOVIE = "add_movie"
UPDATE_RATING = "update_rating"
RENAME_NOMINEE = "rename_nominee"
REMOVE_STAR = "remove_star"
DELETE_MOVIE = "delete_movie"
ADD_DIRECTOR = "add_director"
ADD_NOMINEE = "add_nominee"
DELETE_FILM = "delete_film"

LOG_COLUMNS = ["log_id", "action", "status", "error_message", "log_time"]


def requests_of(changes: DataFrame, action: str) -> DataFrame:
    return changes.where(F.col("action") == action)


def _bad_batches(rows: DataFrame, cond) -> DataFrame:
    return rows.where(cond).select("batch_id").distinct()


def _claimed_in_order(rows: DataFrame, bad: DataFrame, keys: DataFrame) -> DataFrame:
    """Accepted batches: not ``bad`` and no key taken by an earlier accepted batch."""
    candidates = rows.select("batch_id").distinct().join(bad, "batch_id", "left_anti")
    return resolve_in_order(keys, candidates)


# ------------------------------------------------------------- inserts

def _with_last_delete(changes: DataFrame) -> DataFrame:
    """add_movie requests with the latest earlier batch that deletes their film, as ``_freed``."""
    earlier = Window.partitionBy("movie_id").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    deleting = F.when(F.col("action") == DELETE_MOVIE, F.col("batch_id"))
    return requests_of(changes.where(F.col("action").isin(ADD_MOVIE, DELETE_MOVIE))
                       .withColumn("_freed", F.max(deleting).over(earlier)), ADD_MOVIE)


def accepted_movie_inserts(wh: Warehouse, changes: DataFrame, after_deletes: bool = False) -> DataFrame:
    """add_movie requests of accepted batches.

    A batch is rejected when a request has a NULL id, an id repeated within
    the batch (re-sent requests included), an id already in imdb_movies or
    added by an earlier accepted batch, or a value over its length limit.
    With ``after_deletes`` a delete_movie request of an earlier batch frees
    the id again.
    """
    rows = (_with_last_delete(changes) if after_deletes
            else requests_of(changes, ADD_MOVIE).withColumn("_freed", F.lit(None).cast("long")))
    existing = wh.imdb_movies.select("movie_id").withColumn("_exists", F.lit(True))
    checked = rows.join(existing, "movie_id", "left")
    bad = (_bad_batches(checked, F.col("movie_id").isNull() | any_over_limit(IMDB_MOVIE_LIMITS)
                        | (F.coalesce(F.col("_exists"), F.lit(False)) & F.col("_freed").isNull()))
           .unionByName(repeated_within(rows, ["batch_id"], ["movie_id"])).distinct())
    # An id is claimed once between two deletes of its film.
    claim = F.array("movie_id", F.coalesce(F.col("_freed").cast("string"), F.lit("")))
    accepted = _claimed_in_order(rows, bad, rows.select("batch_id", claim.alias("_key")))
    return rows.drop("_freed").join(accepted, "batch_id", "left_semi")


def add_movies(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """imdb_movies plus every accepted add_movie request."""
    return _with_movies(wh, accepted_movie_inserts(wh, changes))


def _with_movies(wh: Warehouse, added: DataFrame) -> DataFrame:
    return wh.imdb_movies.select(*IMDB_MOVIE_COLUMNS).unionByName(added.select(*IMDB_MOVIE_COLUMNS))


def accepted_director_inserts(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """add_director requests of accepted batches (see ``add_directors``)."""
    rows = requests_of(changes, ADD_DIRECTOR)
    known_ids = wh.directors.select("director_id").withColumn("_id_known", F.lit(True))
    known_links = wh.movie_directors.select("movie_id", "director_id").withColumn("_link_known", F.lit(True))
    checked = rows.join(known_ids, "director_id", "left").join(known_links, ["movie_id", "director_id"], "left")
    limits = {**DIRECTOR_LIMITS, **MOVIE_DIRECTOR_LIMITS}
    bad = (_bad_batches(checked, F.col("director_id").isNull() | F.col("movie_id").isNull()
                        | any_over_limit(limits)
                        | F.coalesce(F.col("_id_known"), F.lit(False))
                        | F.coalesce(F.col("_link_known"), F.lit(False)))
           .unionByName(repeated_within(rows, ["batch_id"], ["director_id"]))
           .unionByName(repeated_within(rows, ["batch_id"], ["movie_id", "director_id"]))
           .distinct())
    keys = (rows.select("batch_id", F.array(F.lit("director"), F.col("director_id")).alias("_key"))
            .unionByName(rows.select("batch_id", F.array(F.lit("link"), F.col("movie_id"),
                                                          F.col("director_id")).alias("_key"))))
    accepted = _claimed_in_order(rows, bad, keys)
    return rows.join(accepted, "batch_id", "left_semi")


def add_directors(wh: Warehouse, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(directors, movie_directors) after appending the accepted add_director requests."""
    added = freeze(accepted_director_inserts(wh, changes))
    directors = wh.directors.unionByName(added.select("director_id", "director"))
    links = wh.movie_directors.unionByName(added.select("movie_id", "director_id"))
    return directors, links


def add_nominees(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """nominees plus the add_nominee requests of batches within the length limits."""
    rows = requests_of(changes, ADD_NOMINEE)
    bad = _bad_batches(rows, any_over_limit(NOMINEE_LIMITS))
    added = rows.join(bad, "batch_id", "left_anti").select("nomineeids", "name", "nominee_type")
    return wh.nominees.unionByName(added)


# ------------------------------------------------------------- updates

def _latest_accepted(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the value of the latest batch that does not repeat a key."""
    bad = repeated_within(rows, ["batch_id"], [key])
    ok = rows.join(bad, "batch_id", "left_anti")
    return (ok.groupBy(key).agg(F.max(F.struct("batch_id", F.col(value).alias("_v"))).alias("_last"))
            .select(key, F.col("_last._v").alias("_new"), F.lit(True).alias("_matched")))


def update_ratings(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """imdb_movies with ratings replaced by accepted update_rating requests."""
    new = _latest_accepted(requests_of(changes, UPDATE_RATING), "movie_id", "rating")
    joined = wh.imdb_movies.join(new, "movie_id", "left")
    return joined.select(*[
        (F.when(F.col("_matched"), F.col("_new")).otherwise(F.col("rating")).cast("decimal(2,1)")
         .alias("rating") if c == "rating" else F.col(c)) for c in IMDB_MOVIE_COLUMNS])


def rename_nominees(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """nominees with names replaced where the unsplit id text matches exactly."""
    new = _latest_accepted(requests_of(changes, RENAME_NOMINEE), "nomineeids", "name")
    joined = wh.nominees.join(new, "nomineeids", "left")
    return joined.select(
        "nomineeids",
        F.when(F.col("_matched"), F.col("_new")).otherwise(F.col("name")).alias("name"),
        "nominee_type")


# ------------------------------------------------------------- deletes

def remove_movie_stars(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """movie_stars without the requested (movie_id, star_id) links."""
    pairs = requests_of(changes, REMOVE_STAR).select("movie_id", "star_id")
    return wh.movie_stars.join(pairs, ["movie_id", "star_id"], "left_anti")


def delete_movies(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """imdb_movies without the requested ids; links and nominations untouched."""
    ids = requests_of(changes, DELETE_MOVIE).select("movie_id")
    return wh.imdb_movies.join(ids, "movie_id", "left_anti")


def _film_delete_requests(wh: Warehouse, changes: DataFrame) -> DataFrame:
    nominated = (wh.nominations.where(F.col("filmid").isNotNull())
                 .select(F.col("filmid").alias("movie_id")).distinct()
                 .withColumn("_blocked", F.lit(True)))
    return (requests_of(changes, DELETE_FILM).select("batch_id", "change_id", "movie_id")
            .join(nominated, "movie_id", "left")
            .withColumn("_blocked", F.coalesce(F.col("_blocked"), F.lit(False))))


def delete_films_guarded(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """films without the rows of requested films that have no nomination."""
    deletable = _film_delete_requests(wh, changes).where(~F.col("_blocked")).select(
        F.col("movie_id").alias("filmid"))
    return wh.films.join(deletable, "filmid", "left_anti")


def _batch_times(changes: DataFrame) -> DataFrame:
    return changes.groupBy("batch_id").agg(F.max("requested_at").alias("log_time"))


def _blocked_delete_entries(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """One log entry per films row of each blocked delete request."""
    blocked = _film_delete_requests(wh, changes).where(F.col("_blocked"))
    rows_per_film = wh.films.groupBy(F.col("filmid").alias("movie_id")).agg(
        F.count(F.lit(1)).alias("_rows"))
    return (blocked.join(rows_per_film, "movie_id", "inner")
            .select("batch_id", "change_id",
                    F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))).alias("_seq"),
                    F.lit(DELETE_ACTION).alias("action"), F.lit(FAILED_STATUS).alias("status"),
                    F.lit(DELETE_BLOCKED_MESSAGE).alias("error_message")))


def _insert_entries(wh: Warehouse, changes: DataFrame) -> DataFrame:
    return _insert_entries_of(accepted_movie_inserts(wh, changes))


def _insert_entries_of(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "batch_id", "change_id", F.lit(0).alias("_seq"),
        F.lit(INSERT_ACTION).alias("action"), F.lit(SUCCESS_STATUS).alias("status"),
        F.lit(None).cast("string").alias("error_message"))


def _number_log(entries: DataFrame, changes: DataFrame) -> DataFrame:
    timed = entries.join(_batch_times(changes), "batch_id", "left")
    numbered = assign_ids(timed, ["batch_id", "change_id", "_seq"], "log_id")
    return numbered.select(F.col("log_id").cast("long"), "action", "status", "error_message",
                           F.col("log_time").cast("timestamp"))


def insert_movies_audited(wh: Warehouse, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """imdb_movies with the accepted inserts, and their log rows, log_id in request order."""
    added = freeze(accepted_movie_inserts(wh, changes))
    return _with_movies(wh, added), _number_log(_insert_entries_of(added), changes)


def blocked_deletes_log(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Log rows of the film deletes that nominations block, log_id in request order."""
    return _number_log(_blocked_delete_entries(wh, changes), changes)


def audit_log(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Blocked-delete and insert log rows, numbered in request order, newest first."""
    entries = _blocked_delete_entries(wh, changes).unionByName(_insert_entries(wh, changes))
    return _number_log(entries, changes).orderBy(F.col("log_id").desc())


# ------------------------------------------------------------- outcomes

def _updated(requests: DataFrame, key: str, targets: DataFrame) -> DataFrame:
    """Update requests with their outcome; ``targets(key, rows)`` counts the rows that a key names."""
    bad = repeated_within(requests, ["batch_id"], [key]).withColumn("_bad", F.lit(True))
    return requests.join(bad, "batch_id", "left").join(targets, key, "left").select(
        "change_id", F.when(F.col("_bad"), "rejected").when(F.col("rows") > 0, "applied").alias("outcome"), "rows")


def _removed(requests: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """For each key that names rows, the first request for it, which removes them all."""
    first = requests.groupBy(*keys).agg(F.min(F.struct("batch_id", "change_id")).alias("_first"))
    return first.join(targets, keys).select(F.col("_first.change_id").alias("change_id"), F.lit("applied").alias("outcome"), "rows")


def change_request_outcomes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """``change_id, batch_id, action, outcome, rows`` of every request, each judged by the edit of its action alone.

    Outcomes are applied, rejected (with its batch), blocked (a film with
    nominations) and no effect; ``rows`` counts the rows added, set or removed.
    """
    def counted(table: DataFrame, *keys: Column) -> DataFrame:
        return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))

    nominee_requests = requests_of(changes, ADD_NOMINEE)
    added = (accepted_movie_inserts(wh, changes).select("change_id")
             .unionByName(accepted_director_inserts(wh, changes).select("change_id"))
             .unionByName(nominee_requests.join(_bad_batches(nominee_requests, any_over_limit(NOMINEE_LIMITS)), "batch_id", "left_anti")
                          .select("change_id")).select("change_id", F.lit("applied").alias("outcome"), F.lit(1).alias("rows")))
    films = _film_delete_requests(wh, changes)
    movies = wh.imdb_movies.select("movie_id", F.lit(1).alias("rows"))
    judged = (added
              .unionByName(_updated(requests_of(changes, UPDATE_RATING), "movie_id", movies))
              .unionByName(_updated(requests_of(changes, RENAME_NOMINEE), "nomineeids", counted(wh.nominees, F.col("nomineeids"))))
              .unionByName(_removed(requests_of(changes, DELETE_MOVIE), ["movie_id"], movies))
              .unionByName(_removed(requests_of(changes, REMOVE_STAR), ["movie_id", "star_id"],
                                    wh.movie_stars.withColumn("rows", F.lit(1))))
              .unionByName(_removed(films.where(~F.col("_blocked")), ["movie_id"], counted(wh.films, F.col("filmid").alias("movie_id"))))
              .unionByName(films.where("_blocked").select("change_id", F.lit("blocked").alias("outcome"), F.lit(0).alias("rows"))))
    otherwise = F.when(F.col("action").isin(ADD_MOVIE, ADD_DIRECTOR, ADD_NOMINEE), "rejected").otherwise("no effect")
    outcome = F.coalesce("outcome", otherwise)
    return changes.select("change_id", "batch_id", "action").join(judged, "change_id", "left").select(
        "change_id", "batch_id", "action", outcome.alias("outcome"),
        F.when(outcome == "applied", F.col("rows")).otherwise(0).cast("long").alias("rows"))


# ---------------------------------------------------------- the whole job

def _latest_since(rows: DataFrame, requests: DataFrame, key: str, value: str) -> DataFrame:
    """``rows(_since, ...)`` with ``value`` from the latest accepted request that came after the row.

    ``_since`` is the batch that added the row, NULL for rows of the warehouse.
    """
    bad = repeated_within(requests, ["batch_id"], [key])
    last = (requests.join(bad, "batch_id", "left_anti").groupBy(key)
            .agg(F.max_by(F.struct("batch_id", F.col(value).alias("value")), "batch_id").alias("_last")))
    applies = F.col("_last").isNotNull() & (F.col("_since").isNull() | (F.col("_last.batch_id") >= F.col("_since")))
    return rows.join(last, key, "left").withColumn(
        value, F.when(applies, F.col("_last.value")).otherwise(F.col(value))).drop("_last")


def movies_after(wh: Warehouse, changes: DataFrame, added: DataFrame) -> DataFrame:
    """imdb_movies after all batches in order, given the ``added`` requests that were accepted.

    Only rows that no later batch deletes are left, each with the latest
    rating set since it was added.
    """
    deleted = requests_of(changes, DELETE_MOVIE).groupBy("movie_id").agg(F.max("batch_id").alias("_deleted"))
    rows = (wh.imdb_movies.select(*IMDB_MOVIE_COLUMNS, F.lit(None).cast("long").alias("_since"))
            .unionByName(added.select(*IMDB_MOVIE_COLUMNS, F.col("batch_id").alias("_since"))))
    left = rows.join(deleted, "movie_id", "left").where(
        F.col("_deleted").isNull() | (F.col("_since") > F.col("_deleted")))
    return _latest_since(left, requests_of(changes, UPDATE_RATING), "movie_id", "rating").select(
        *(F.col(c).cast("decimal(2,1)") if c == "rating" else F.col(c) for c in IMDB_MOVIE_COLUMNS))


def nominees_after(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """nominees after all batches in order: each row has the latest name set since it was added."""
    requests = requests_of(changes, ADD_NOMINEE)
    bad = _bad_batches(requests, any_over_limit(NOMINEE_LIMITS))
    columns = ["nomineeids", "name", "nominee_type"]
    rows = (wh.nominees.select(*columns, F.lit(None).cast("long").alias("_since"))
            .unionByName(requests.join(bad, "batch_id", "left_anti")
                         .select(*columns, F.col("batch_id").alias("_since"))))
    return _latest_since(rows, requests_of(changes, RENAME_NOMINEE), "nomineeids", "name").select(*columns)


def apply_change_batches(spark: SparkSession, wh: Warehouse, changes: DataFrame,
                         out_dir: str) -> DataFrame:
    """Apply every action of the request table and write the changed tables.

    The result is that of applying the batches one by one by ``batch_id``;
    within a batch, rows are added first, then updated, then deleted.  Writes
    imdb_movies, directors, movie_directors, movie_stars, nominees, films and
    the transaction log below ``out_dir``.  Returns one row per (batch_id,
    action) with the number of requests and whether the batch's requests of
    that action were applied.
    """
    # The ordered acceptance runs once per action; everything below reuses it.
    movie_adds = freeze(accepted_movie_inserts(wh, changes, after_deletes=True))
    director_adds = freeze(accepted_director_inserts(wh, changes))
    movies = movies_after(wh, changes, movie_adds)
    directors = wh.directors.unionByName(director_adds.select("director_id", "director"))
    links = wh.movie_directors.unionByName(director_adds.select("movie_id", "director_id"))
    nominees = nominees_after(wh, changes)
    entries = _blocked_delete_entries(wh, changes).unionByName(_insert_entries_of(movie_adds))
    outputs = {
        "imdb_movies": movies, "directors": directors, "movie_directors": links,
        "movie_stars": remove_movie_stars(wh, changes), "nominees": nominees,
        "films": delete_films_guarded(wh, changes),
        "transaction_log": _number_log(entries, changes).orderBy(F.col("log_id").desc()),
    }
    # The writes are independent jobs: submitted together, the scheduler runs
    # them side by side instead of leaving the cluster idle between them.
    write_all(outputs, out_dir)

    applied = (movie_adds.select("batch_id", "action")
               .unionByName(director_adds.select("batch_id", "action"))
               .distinct().withColumn("_applied", F.lit(True)))
    rejected_updates = (repeated_within(requests_of(changes, UPDATE_RATING), ["batch_id"], ["movie_id"])
                        .withColumn("action", F.lit(UPDATE_RATING))
                        .unionByName(repeated_within(requests_of(changes, RENAME_NOMINEE),
                                                     ["batch_id"], ["nomineeids"])
                                     .withColumn("action", F.lit(RENAME_NOMINEE)))
                        .unionByName(_bad_batches(requests_of(changes, ADD_NOMINEE),
                                                  any_over_limit(NOMINEE_LIMITS))
                                     .withColumn("action", F.lit(ADD_NOMINEE)))
                        .withColumn("_rejected", F.lit(True)))
    summary = changes.groupBy("batch_id", "action").agg(F.count(F.lit(1)).alias("requests"))
    checked = F.col("action").isin(ADD_MOVIE, ADD_DIRECTOR)
    return (summary.join(applied, ["batch_id", "action"], "left")
            .join(rejected_updates, ["batch_id", "action"], "left")
            .select("batch_id", "action", F.col("requests").cast("long"),
                    F.when(checked, F.coalesce(F.col("_applied"), F.lit(False)))
                    .otherwise(~F.coalesce(F.col("_rejected"), F.lit(False))).alias("applied"))
            .orderBy("batch_id", "action"))
