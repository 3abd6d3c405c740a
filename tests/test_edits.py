"""Batch validation and ordered acceptance of change requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse.operators.batches import resolve_in_order
from reelhouse.plans import edits, jobs
from reelhouse.sources import tables
from tests.test_handworked import CHANGE_SCHEMA, change


def accepted(spark, claims, candidates):
    c = spark.createDataFrame(claims, "batch_id bigint, _key string")
    b = spark.createDataFrame([(x,) for x in candidates], "batch_id bigint")
    return sorted(r["batch_id"] for r in resolve_in_order(c, b).collect())


def test_conflict_chain_is_resolved_in_order(spark):
    # 1 takes x; 2 wants x and y (rejected); 3 wants y (free again, accepted);
    # 4 wants y (taken by 3, rejected); 5 claims nothing it conflicts on.
    claims = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "y"), (5, "z")]
    assert accepted(spark, claims, [1, 2, 3, 4, 5]) == [1, 3, 5]


def test_rejected_candidates_free_their_keys(spark):
    # batch 1 failed its own checks, so batch 2 may take x
    assert accepted(spark, [(2, "x")], [2]) == [2]


def test_claims_of_failed_batches_are_ignored(spark):
    # batch 1 claims x but failed its own checks, so it never takes x
    assert accepted(spark, [(1, "x"), (2, "x"), (3, "x")], [2, 3]) == [2]


def test_batch_without_claims_is_accepted(spark):
    assert accepted(spark, [(1, "x")], [1, 2]) == [1, 2]


@pytest.fixture(scope="module")
def wh(spark):
    from tests.test_handworked import AWARDS, AWARD_SCHEMA, LISTING_SCHEMA, LISTINGS, T0
    from reelhouse.plans.warehouse import Warehouse
    listing_rows = [(m, n, y, None, None, g, None if r is None else Decimal(r), d, di, s, si, v, None, T0)
                    for m, n, y, g, r, d, di, s, si, v in LISTINGS]
    award_rows = [(i, c, y, None, cc, cat, f, fi, n, ni, w, T0) for i, c, y, cc, cat, f, fi, n, ni, w in AWARDS]
    return Warehouse(spark.createDataFrame(listing_rows, LISTING_SCHEMA),
                     spark.createDataFrame(award_rows, AWARD_SCHEMA))


def test_add_movies_rejects_whole_batches(spark, wh):
    long_name = "x" * 101  # over the 100-character limit
    changes = spark.createDataFrame([
        change(1, 1, "add_movie", movie_id="tt5", movie_name="New"),
        change(2, 2, "add_movie", movie_id="tt6", movie_name="Dup"),
        change(3, 2, "add_movie", movie_id="tt6", movie_name="Dup"),     # re-sent: batch 2 rejected
        change(4, 3, "add_movie", movie_id="tt1", movie_name="Old"),     # exists: batch 3 rejected
        change(5, 3, "add_movie", movie_id="tt7", movie_name="Fine"),
        change(6, 4, "add_movie", movie_id="tt5", movie_name="Again"),   # added by batch 1
        change(7, 5, "add_movie", movie_id="tt8", movie_name=long_name),
        change(8, 6, "add_movie", movie_id=None, movie_name="No id"),
        change(9, 7, "add_movie", movie_id="tt6", movie_name="Later"),   # free: batch 2 failed
    ], CHANGE_SCHEMA)
    ids = sorted(r["movie_id"] for r in edits.add_movies(wh, changes).collect())
    assert ids == ["tt1", "tt2", "tt3", "tt4", "tt5", "tt6"]
    names = {r["movie_id"]: r["movie_name"] for r in edits.add_movies(wh, changes).collect()}
    assert names["tt6"] == "Later"
    log = edits.insert_movies_audited(wh, changes)[1].orderBy("log_id").collect()
    assert [r["log_id"] for r in log] == [1, 2]
    assert all(r["status"] == "SUCCESS" and r["error_message"] is None for r in log)


def test_update_ratings_latest_accepted_batch_wins(spark, wh):
    later = dt.datetime(2026, 2, 1)
    changes = spark.createDataFrame([
        change(1, 1, "update_rating", movie_id="tt1", rating=Decimal("5.5")),
        change(2, 2, "update_rating", movie_id="tt1", rating=None),
        change(3, 3, "update_rating", movie_id="tt2", rating=Decimal("1.0")),
        change(4, 3, "update_rating", movie_id="tt2", rating=Decimal("2.0"), at=later),  # repeat: rejected
        change(5, 4, "update_rating", movie_id="tt404", rating=Decimal("3.0")),
    ], CHANGE_SCHEMA)
    got = {r["movie_id"]: r["rating"] for r in edits.update_ratings(wh, changes).collect()}
    assert got == {"tt1": None, "tt2": Decimal("7.0"), "tt3": Decimal("9.0"), "tt4": None}


def test_rename_and_remove(spark, wh):
    changes = spark.createDataFrame([
        change(1, 1, "rename_nominee", nomineeids="s1", name=" Samuel "),
        change(2, 1, "remove_star", movie_id="tt1", star_id="s2"),
        change(3, 1, "delete_movie", movie_id="tt4"),
    ], CHANGE_SCHEMA)
    names = sorted(r["name"] for r in edits.rename_nominees(wh, changes).collect())
    assert " Samuel " in names and "Sam" not in names
    links = sorted((r["movie_id"], r["star_id"]) for r in edits.remove_movie_stars(wh, changes).collect())
    assert ("tt1", "s2") not in links and ("tt1", "s1") in links
    assert sorted(r["movie_id"] for r in edits.delete_movies(wh, changes).collect()) == ["tt1", "tt2", "tt3"]
    # no cascade: the link table still names the deleted film
    assert wh.movie_directors.where("movie_id = 'tt4'").count() == 2


def test_apply_change_batches_writes_every_table(spark, wh):
    from reelhouse.session import scratch_dir
    changes = spark.createDataFrame([
        change(1, 1, "add_movie", movie_id="tt5", movie_name="New"),
        change(2, 2, "add_movie", movie_id="tt1", movie_name="Old"),          # exists: rejected
        change(3, 3, "update_rating", movie_id="tt5", rating=Decimal("6.5")),  # the film batch 1 added
        change(4, 4, "delete_movie", movie_id="tt4"),
        change(5, 5, "add_director", director_id="d9", director="Dee", movie_id="tt3"),
        change(6, 6, "rename_nominee", nomineeids="s1", name=" Samuel "),
        change(7, 7, "remove_star", movie_id="tt1", star_id="s2"),
        change(8, 8, "add_nominee", nomineeids="p9", name="Neo", nominee_type="PERSON"),
        change(9, 9, "delete_film", movie_id="tt1"),                             # nominated: blocked
    ], CHANGE_SCHEMA)
    out = scratch_dir(spark, "apply-test")
    summary = {(r["batch_id"], r["action"]): (r["requests"], r["applied"])
               for r in edits.apply_change_batches(spark, wh, changes, out).collect()}
    assert summary[(2, "add_movie")] == (1, False)
    assert all(applied for key, (_, applied) in summary.items() if key != (2, "add_movie"))

    def table(name):
        return spark.read.parquet(f"{out}/{name}")

    ratings = {r["movie_id"]: r["rating"] for r in table("imdb_movies").collect()}
    assert sorted(ratings) == ["tt1", "tt2", "tt3", "tt5"] and ratings["tt5"] == Decimal("6.5")
    assert ("d9", "Dee") in [(r["director_id"], r["director"]) for r in table("directors").collect()]
    assert ("tt3", "d9") in [(r["movie_id"], r["director_id"]) for r in table("movie_directors").collect()]
    links = [(r["movie_id"], r["star_id"]) for r in table("movie_stars").collect()]
    assert ("tt1", "s2") not in links and ("tt1", "s1") in links
    names = [r["name"] for r in table("nominees").collect()]
    assert " Samuel " in names and "Neo" in names and "Sam" not in names
    assert table("films").where("filmid = 'tt1'").count() == 2
    log = [(r["log_id"], r["action"], r["status"]) for r in table("transaction_log").orderBy("log_id").collect()]
    # one insert, then the blocked delete once per films row of tt1
    assert log == [(1, "INSERT MOVIE", "SUCCESS"), (2, "DELETE MOVIE", "FAILED"), (3, "DELETE MOVIE", "FAILED")]


def test_batches_apply_in_order_across_actions(spark, wh):
    from reelhouse.session import scratch_dir
    changes = spark.createDataFrame([
        change(1, 1, "add_nominee", nomineeids="p9", name="Neo", nominee_type="PERSON"),
        change(2, 2, "rename_nominee", nomineeids="p9", name="Thomas"),         # add, then rename
        change(3, 2, "rename_nominee", nomineeids="p8", name="Early"),
        change(4, 3, "add_nominee", nomineeids="p8", name="Trin", nominee_type="PERSON"),  # rename came before
        change(5, 1, "delete_movie", movie_id="tt1"),
        change(6, 2, "update_rating", movie_id="tt1", rating=Decimal("1.0")),   # no such film at that time
        change(7, 3, "add_movie", movie_id="tt1", movie_name="Back", rating=Decimal("4.0")),
        change(8, 4, "add_movie", movie_id="tt1", movie_name="Twice"),          # there again: rejected
        change(9, 5, "update_rating", movie_id="tt2", rating=Decimal("2.0")),
        change(10, 6, "delete_movie", movie_id="tt2"),                          # rating, then delete
        change(11, 7, "add_movie", movie_id="tt5", movie_name="New"),
        change(12, 8, "delete_movie", movie_id="tt5"),
        change(13, 9, "add_movie", movie_id="tt5", movie_name="Newer"),
        change(14, 10, "update_rating", movie_id="tt5", rating=Decimal("8.0")),
    ], CHANGE_SCHEMA)
    out = scratch_dir(spark, "order-test")
    summary = {(r["batch_id"], r["action"]): r["applied"]
               for r in edits.apply_change_batches(spark, wh, changes, out).collect()}
    assert [b for (b, action), applied in sorted(summary.items()) if not applied] == [4]
    movies = {r["movie_id"]: (r["movie_name"], r["rating"]) for r in spark.read.parquet(f"{out}/imdb_movies").collect()}
    assert sorted(movies) == ["tt1", "tt3", "tt4", "tt5"]
    assert movies["tt1"] == ("Back", Decimal("4.0")) and movies["tt5"] == ("Newer", Decimal("8.0"))
    names = {r["nomineeids"]: r["name"] for r in spark.read.parquet(f"{out}/nominees").collect()}
    assert names["p9"] == "Thomas" and names["p8"] == "Trin"


# ------------------------------------------------------- written edit tables

def beside(spark, stored, name):
    """Another table that the job wrote into the same folder."""
    return spark.read.parquet(stored.inputFiles()[0].rsplit("/", 2)[0] + f"/{name}")


def test_edit_jobs_write_all_their_tables(spark, medium_dir):
    wh, changes = jobs.warehouse_of(spark, medium_dir), tables.change_requests(spark, medium_dir)
    added = edits.accepted_movie_inserts(wh, changes).count()
    assert added > 0
    assert jobs.add_movies(spark, medium_dir).count() == wh.imdb_movies.count() + added
    directors = jobs.add_directors(spark, medium_dir)
    links = beside(spark, directors, "movie_directors")
    assert links.count() - wh.movie_directors.count() == directors.count() - wh.directors.count() > 0
    log = jobs.insert_movies_audited(spark, medium_dir)
    assert log.count() == added and beside(spark, log, "imdb_movies").count() == wh.imdb_movies.count() + added
    films = jobs.delete_films_guarded(spark, medium_dir)
    blocked = beside(spark, films, "transaction_log")
    assert films.count() <= wh.films.count()
    assert blocked.select("action", "status").distinct().count() == 1 and blocked.first().status == "FAILED"
    assert [r.log_id for r in blocked.orderBy("log_id").collect()] == list(range(1, blocked.count() + 1))


def test_outcome_of_every_request(spark, wh):
    films = [r.filmid for r in wh.films.collect()]
    nominee = wh.nominees.groupBy("nomineeids").count().orderBy("nomineeids").first()
    star = wh.movie_stars.orderBy("movie_id", "star_id").first()
    requests = [
        (change(1, 1, "add_movie", movie_id="tt5", movie_name="New"), "applied", 1),
        (change(2, 2, "add_movie", movie_id="tt5", movie_name="Again"), "rejected", 0),
        (change(3, 2, "update_rating", movie_id="tt1", rating=None), "applied", 1),
        (change(4, 2, "update_rating", movie_id="tt5"), "no effect", 0),  # only add_movies knows tt5
        (change(5, 3, "update_rating", movie_id="tt1"), "rejected", 0),
        (change(6, 3, "update_rating", movie_id="tt1"), "rejected", 0),
        (change(7, 4, "update_rating", movie_id=None), "no effect", 0),
        (change(8, 4, "update_rating", movie_id=None), "no effect", 0),
        (change(9, 4, "rename_nominee", nomineeids=nominee["nomineeids"], name="N"), "applied", nominee["count"]),
        (change(10, 6, "delete_movie", movie_id="tt1"), "no effect", 0),
        (change(11, 5, "delete_movie", movie_id="tt1"), "applied", 1),  # its batch comes first
        (change(12, 5, "remove_star", movie_id=star.movie_id, star_id=star.star_id), "applied", 1),
        (change(13, 5, "remove_star", movie_id=star.movie_id, star_id=star.star_id), "no effect", 0),
        (change(14, 5, "add_nominee", nomineeids="x" * 151), "rejected", 0),
        (change(15, 5, "delete_film", movie_id="tt999"), "no effect", 0),
        (change(16, 5, "unheard_of", movie_id="tt1"), "no effect", 0),
    ]
    nominated = {r.filmid for r in wh.nominations.collect()}
    requests.append((change(17, 5, "delete_film", movie_id=next(f for f in films if f in nominated)), "blocked", 0))
    found = edits.change_request_outcomes(wh, spark.createDataFrame([r for r, *_ in requests], CHANGE_SCHEMA))
    assert {r.change_id: (r.outcome, r.rows) for r in found.collect()} == {r[0]: (outcome, n) for r, outcome, n in requests}


def test_applied_inserts_are_those_logged(spark, medium_dir):
    found = jobs.change_request_outcomes(spark, medium_dir)
    assert found.count() == tables.change_requests(spark, medium_dir).count()
    applied = found.where("action = 'add_movie' and outcome = 'applied'").count()
    assert applied == jobs.insert_movies_audited(spark, medium_dir).count() > 0
