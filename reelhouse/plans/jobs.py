"""Runnable jobs: one function per question, each taking (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(listings, award_rows, csv_lines, change_requests, filter_requests).  Jobs
that write tables write below a fresh folder under ``spark.checkpoint.dir``.
Warehouse tables and the dashboard frame are built once per session and data
folder and persisted, since most jobs read them; they are built anew when the
folder's files change.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import winner_flag
from reelhouse.plans import (
    clustered, dashboard, density, edits, history, network, panels, reports, requests, warehouse, win_model,
)
from reelhouse.plans.dashboard import Filters
from reelhouse.schemas import AWARD_HEADERS, LISTING_COLUMNS
from reelhouse.session import freeze, scratch_dir, shared_dir
from reelhouse.sources import csv_export, csv_writer, tables
from reelhouse.sources.sinks import write_table
from reelhouse.streaming import upsert

_WAREHOUSES: dict = {}


def warehouse_of(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    """The (persisted) warehouse of a data folder, built once for the files that it holds."""
    key = (spark.sparkContext.applicationId, data_dir)
    files = tables.feed_files(spark, data_dir)
    known, built = _WAREHOUSES.get(key, (None, None))
    if known != files:
        if built:
            built.release()
            tables.refresh_feeds(spark, data_dir)
        built = warehouse.Warehouse.from_dir(spark, data_dir, cache=True)
        _WAREHOUSES[key] = (files, built)
    return built


def frame_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.cached_frame(spark, data_dir)


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_movies(frame_of(spark, data_dir), Filters())


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.change_requests(spark, data_dir)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.filter_requests(spark, data_dir)


# ---------------------------------------------------------- warehouse tables

def ceremonies(spark, data_dir):
    return warehouse_of(spark, data_dir).ceremonies


def films(spark, data_dir):
    return warehouse_of(spark, data_dir).films


def categories(spark, data_dir):
    return warehouse_of(spark, data_dir).categories


def nominees(spark, data_dir):
    return warehouse_of(spark, data_dir).nominees


def nominations(spark, data_dir):
    return warehouse_of(spark, data_dir).nominations


def directors(spark, data_dir):
    return warehouse_of(spark, data_dir).directors


def movie_directors(spark, data_dir):
    return warehouse_of(spark, data_dir).movie_directors


def stars(spark, data_dir):
    return warehouse_of(spark, data_dir).stars


def movie_stars(spark, data_dir):
    return warehouse_of(spark, data_dir).movie_stars


def genres(spark, data_dir):
    return warehouse_of(spark, data_dir).genres


def movie_genres(spark, data_dir):
    return warehouse_of(spark, data_dir).movie_genres


def imdb_movies(spark, data_dir):
    return warehouse_of(spark, data_dir).imdb_movies


def normalise_awards(spark, data_dir):
    """Write the five award tables; return the stored nominations."""
    return warehouse.normalise_awards(spark, tables.award_rows(spark, data_dir),
                                      scratch_dir(spark, "award-warehouse"))


def normalise_catalogue(spark, data_dir):
    """Write the seven catalogue tables; return the stored imdb_movies."""
    return warehouse.normalise_catalogue(spark, tables.listings(spark, data_dir),
                                         scratch_dir(spark, "catalogue-warehouse"))


# ------------------------------------------------------------------ checks

def key_violations(spark, data_dir):
    return reports.key_violations(warehouse_of(spark, data_dir))


def orphan_nominations(spark, data_dir):
    return reports.orphan_nominations(warehouse_of(spark, data_dir))


def type_violations(spark, data_dir):
    return reports.type_violations(warehouse_of(spark, data_dir))


# ------------------------------------------------------------------- joins

def film_ratings(spark, data_dir):
    return reports.film_ratings(warehouse_of(spark, data_dir))


def ceremony_nominations(spark, data_dir):
    return reports.ceremony_nominations(warehouse_of(spark, data_dir))


def category_nominations(spark, data_dir):
    return reports.category_nominations(warehouse_of(spark, data_dir))


def nominee_nominations(spark, data_dir):
    return reports.nominee_nominations(warehouse_of(spark, data_dir))


def film_nomination_details(spark, data_dir):
    return reports.film_nomination_details(warehouse_of(spark, data_dir))


def movies_with_directors(spark, data_dir):
    return reports.movies_with_directors(warehouse_of(spark, data_dir))


def directors_with_movies(spark, data_dir):
    return reports.directors_with_movies(warehouse_of(spark, data_dir))


def movies_with_stars(spark, data_dir):
    return reports.movies_with_stars(warehouse_of(spark, data_dir))


def stars_with_movies(spark, data_dir):
    return reports.stars_with_movies(warehouse_of(spark, data_dir))


def movies_with_genres(spark, data_dir):
    return reports.movies_with_genres(warehouse_of(spark, data_dir))


def genres_with_movies(spark, data_dir):
    return reports.genres_with_movies(warehouse_of(spark, data_dir))


# ----------------------------------------------------------------- reports

def film_nominations(spark, data_dir):
    return reports.film_nominations(warehouse_of(spark, data_dir))


def movie_director_list(spark, data_dir):
    return reports.movie_director_list(warehouse_of(spark, data_dir))


def nominations_per_film(spark, data_dir):
    return reports.nominations_per_film(warehouse_of(spark, data_dir))


def nominations_per_film_deduped(spark, data_dir):
    return reports.nominations_per_film_deduped(warehouse_of(spark, data_dir))


def wins_per_ceremony_year(spark, data_dir):
    return reports.wins_per_ceremony_year(warehouse_of(spark, data_dir))


def wins_per_ceremony_year_deduped(spark, data_dir):
    return reports.wins_per_ceremony_year_deduped(warehouse_of(spark, data_dir))


def top_rated_nominated(spark, data_dir):
    return reports.top_rated_nominated(warehouse_of(spark, data_dir))


def multi_director_movies(spark, data_dir):
    return reports.multi_director_movies(warehouse_of(spark, data_dir))


def stars_in_winning_films(spark, data_dir):
    return reports.stars_in_winning_films(warehouse_of(spark, data_dir))


def above_average_movies(spark, data_dir):
    return reports.above_average_movies(warehouse_of(spark, data_dir))


def category_frequency(spark, data_dir):
    return reports.category_frequency(warehouse_of(spark, data_dir))


def nomination_count_by_film(spark, data_dir):
    return reports.nomination_count_by_film(warehouse_of(spark, data_dir))


def movies_by_director(spark, data_dir):
    return reports.movies_by_director(warehouse_of(spark, data_dir))


def movie_stars_by_movie(spark, data_dir):
    return reports.movie_stars_by_movie(warehouse_of(spark, data_dir))


def oscar_winners(spark, data_dir):
    return reports.oscar_winners(warehouse_of(spark, data_dir))


def person_award_records(spark, data_dir):
    return reports.person_award_records(warehouse_of(spark, data_dir))


def award_link_audit(spark, data_dir):
    return reports.award_link_audit(warehouse_of(spark, data_dir))


def film_fact_history(spark, data_dir):
    return history.film_fact_history(tables.listings(spark, data_dir))


def film_win_model(spark, data_dir):
    """Fit the model of winning films, store it, and score every film with the stored one."""
    wh = warehouse_of(spark, data_dir)
    films = freeze(win_model.films_with_outcome(wh.catalogue, warehouse.genre_tokens(wh.listing_rows), wh.awards))
    model = write_table(win_model.fit(films), scratch_dir(spark, "win-model"))
    return win_model.score(films, model).select("movie_id", "won", "win_probability")


# ---------------------------------------------------------------- network

def build_actor_network(spark, data_dir):
    """Store the co-star network's nodes and links; return the stored links."""
    wh = warehouse_of(spark, data_dir)
    return _written(spark, "actor-network", {"nodes": network.cast_nodes(wh.movie_stars, wh.stars),
                                             "links": network.cast_links(wh.movie_stars)}, "links")


def actor_network_rank(spark, data_dir):
    return network.link_rank(network.cast_links(warehouse_of(spark, data_dir).movie_stars))


def actor_separation(spark, data_dir):
    """Steps from the best-linked star to every other."""
    links = warehouse_of(spark, data_dir).movie_stars
    return network.separation(network.cast_links(links), links.select("star_id").distinct())


# ------------------------------------------------------------------- edits

def _written(spark, purpose, frames, shown):
    """Write ``frames`` side by side in a fresh folder and return the stored table ``shown``."""
    out = scratch_dir(spark, purpose)
    warehouse.write_all(frames, out)
    return spark.read.parquet(os.path.join(out, shown))


def add_movies(spark, data_dir):
    """Write the new imdb_movies and return it."""
    movies = edits.add_movies(warehouse_of(spark, data_dir), _changes(spark, data_dir))
    return _written(spark, "added-movies", {"imdb_movies": movies}, "imdb_movies")


def add_directors(spark, data_dir):
    """Write the new directors and movie_directors; return the directors."""
    directors, links = edits.add_directors(warehouse_of(spark, data_dir), _changes(spark, data_dir))
    return _written(spark, "added-directors", {"directors": directors, "movie_directors": links}, "directors")


def update_ratings(spark, data_dir):
    return edits.update_ratings(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def rename_nominees(spark, data_dir):
    return edits.rename_nominees(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def remove_movie_stars(spark, data_dir):
    return edits.remove_movie_stars(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def delete_movies(spark, data_dir):
    return edits.delete_movies(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def add_nominees(spark, data_dir):
    return edits.add_nominees(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def delete_films_guarded(spark, data_dir):
    """Write the films that are left and a log of the blocked deletes; return the films."""
    wh, changes = warehouse_of(spark, data_dir), _changes(spark, data_dir)
    return _written(spark, "deleted-films", {"films": edits.delete_films_guarded(wh, changes),
                                             "transaction_log": edits.blocked_deletes_log(wh, changes)}, "films")


def insert_movies_audited(spark, data_dir):
    """Write the new imdb_movies and a log of the inserts; return the log."""
    movies, log = edits.insert_movies_audited(warehouse_of(spark, data_dir), _changes(spark, data_dir))
    return _written(spark, "audited-inserts", {"imdb_movies": movies, "transaction_log": log}, "transaction_log")


def audit_log(spark, data_dir):
    return edits.audit_log(warehouse_of(spark, data_dir), _changes(spark, data_dir))


def apply_change_batches(spark, data_dir):
    """Apply every change batch and write the changed tables and log."""
    return edits.apply_change_batches(spark, warehouse_of(spark, data_dir), _changes(spark, data_dir),
                                      scratch_dir(spark, "edited-warehouse"))


def change_request_outcomes(spark, data_dir):
    return edits.change_request_outcomes(warehouse_of(spark, data_dir), _changes(spark, data_dir))


# --------------------------------------------------------------- dashboard

def build_award_dashboard_frame(spark, data_dir):
    return frame_of(spark, data_dir)


def merge_awards_by_id(spark, data_dir):
    return dashboard.build_frame_by_id(tables.listings(spark, data_dir),
                                       tables.award_rows(spark, data_dir))


def year_bounds(spark, data_dir):
    return dashboard.year_bounds(frame_of(spark, data_dir))


def genre_options(spark, data_dir):
    """The frame's genre choices, read from the catalogue alone: nominations add no film and no genre to it."""
    genres = tables.listings(spark, data_dir).select("movie_id", "genre", "scraped_at")
    return dashboard.genre_options(tables.current_listings(genres))


def filter_movies(spark, data_dir):
    return _filtered(spark, data_dir)


def overview_kpis(spark, data_dir):
    return dashboard.overview_kpis(_filtered(spark, data_dir))


def ratings_by_win_status(spark, data_dir):
    return dashboard.ratings_by_win_status(_filtered(spark, data_dir))


def rating_density(spark, data_dir):
    return density.rating_density(dashboard.ratings_by_win_status(_filtered(spark, data_dir)))


def winning_movies_per_year(spark, data_dir):
    return dashboard.winning_movies_per_year(_filtered(spark, data_dir))


def genre_success_rate(spark, data_dir):
    return dashboard.genre_success_rate(frame_of(spark, data_dir), Filters())


def director_summary(spark, data_dir):
    return dashboard.director_summary(_filtered(spark, data_dir))


def top_directors(spark, data_dir):
    return dashboard.top_directors(_filtered(spark, data_dir))


def actor_summary(spark, data_dir):
    return dashboard.actor_summary(_filtered(spark, data_dir))


def top_actors_by_wins(spark, data_dir):
    return dashboard.top_actors_by_wins(_filtered(spark, data_dir))


def approx_winning_titles_per_year(spark, data_dir):
    return dashboard.approx_winning_titles_per_year(_filtered(spark, data_dir))


def approx_genre_title_counts(spark, data_dir):
    return dashboard.approx_genre_title_counts(frame_of(spark, data_dir))


# ----------------------------------------------------------- request pages

def search_movies(spark, data_dir):
    return requests.search_movies(_requests(spark, data_dir), frame_of(spark, data_dir))


def movie_labels(spark, data_dir):
    """Pick-list labels of every explorer request, computed once for equal texts."""
    frame = frame_of(spark, data_dir)
    asks = _asks(spark, data_dir, requests.EXPLORER_PAGE).withColumn("search_text", F.lower("search_text"))
    return panels.for_every_request(asks, ["search_text"],
                                    lambda few: requests.movie_labels(requests.search_movies(few, frame)))


def movie_detail(spark, data_dir):
    return requests.movie_detail(_requests(spark, data_dir), frame_of(spark, data_dir))


def movie_awards(spark, data_dir):
    return requests.movie_awards(_requests(spark, data_dir), frame_of(spark, data_dir))


def director_filmography(spark, data_dir):
    return requests.director_filmography(_requests(spark, data_dir), frame_of(spark, data_dir))


def actor_filmography(spark, data_dir):
    return requests.actor_filmography(_requests(spark, data_dir), frame_of(spark, data_dir))


def filter_request_overviews(spark, data_dir):
    """Headline numbers of every request, computed once for equal filters."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_requests(spark, data_dir), panels.FILTER,
                                    lambda few: requests.filter_request_overviews(few, frame))


def request_genre_success(spark, data_dir):
    """Genre success of every overview request, computed once for equal filters."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_asks(spark, data_dir, requests.OVERVIEW_PAGE), panels.FILTER,
                                    lambda few: requests.request_genre_success(few, frame))


def _asks(spark, data_dir, page):
    return _requests(spark, data_dir).where(F.col("page") == page)


def director_summary_by_request(spark, data_dir):
    """The directors table of every directors-page request, best rated first."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_asks(spark, data_dir, requests.DIRECTORS_PAGE), panels.FILTER,
                                    lambda few: panels.director_summaries(few, frame)).orderBy(
        "request_id", F.desc_nulls_last("avg_rating"), "director")


def actor_summary_by_request(spark, data_dir):
    """The actors table of every actors-page request."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_asks(spark, data_dir, requests.ACTORS_PAGE), panels.FILTER,
                                    lambda few: panels.actor_summaries(few, frame))


def top_directors_by_request(spark, data_dir):
    """The ten best-rated directors of every directors-page request."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_asks(spark, data_dir, requests.DIRECTORS_PAGE), panels.FILTER,
                                    lambda few: panels.best_directors(few, frame))


def top_actors_by_request(spark, data_dir):
    """The ten actors whose films won most often, for every actors-page request."""
    frame = frame_of(spark, data_dir)
    return panels.for_every_request(_asks(spark, data_dir, requests.ACTORS_PAGE), panels.FILTER,
                                    lambda few: panels.winning_actors(few, frame))


def request_genre_success_by_option_set(spark, data_dir):
    return panels.genre_success_by_option_set(_requests(spark, data_dir), frame_of(spark, data_dir))


def serve_dashboard_requests(spark, data_dir):
    """Compute and store every panel of every logged request; return the panels' sizes."""
    return panels.serve_requests(_requests(spark, data_dir), frame_of(spark, data_dir), scratch_dir(spark, "panels"))


# ------------------------------------------------------------- CSV exports

def _lines(spark, data_dir):
    return csv_export.read_lines(spark, os.path.join(data_dir, "csv_lines.parquet"))


def load_catalogue_csv(spark, data_dir):
    """Parse the catalogue export; write typed rows and quarantine."""
    return csv_export.load_catalogue_csv(_lines(spark, data_dir), scratch_dir(spark, "csv-load"))


def load_awards_csv(spark, data_dir):
    """Parse the awards export; write typed rows and quarantine."""
    return csv_export.load_awards_csv(_lines(spark, data_dir), scratch_dir(spark, "csv-load"))


def clean_winner_flag(spark, data_dir):
    typed, _ = csv_export.parse_awards(_lines(spark, data_dir))
    return csv_export.clean_winner_flag(typed)


def merge_csv_exports(spark, data_dir):
    """The dashboard frame over the parsed exports, winner read loosely."""
    out = scratch_dir(spark, "csv-load")
    catalogue = csv_export.load_catalogue_csv(_lines(spark, data_dir), out)
    awards = csv_export.load_awards_csv(_lines(spark, data_dir), out)
    side = dashboard.award_side(awards, winner_flag("winner"))
    return dashboard.merge_by_title(catalogue, side)


def export_dashboard_csvs(spark, data_dir):
    """Write the current catalogue and awards as the two CSV files that the dashboard loads; return their records."""
    wh, out = warehouse_of(spark, data_dir), scratch_dir(spark, "dashboard-csvs")
    films = csv_writer.write_single_csv(wh.catalogue, {c: c for c in LISTING_COLUMNS}, out, "imdb_final.csv")
    awards = csv_writer.write_single_csv(wh.awards, AWARD_HEADERS, out, "oscars_final.csv")
    return films.unionByName(awards)


# --------------------------------------------------------------- streaming

def _stream_job(spark, data_dir, table, keys, order_col, purpose):
    """Bring the stored table of a feed up to date; table and progress have a fixed place per data folder."""
    schema = tables.read_table(spark, data_dir, table).schema
    feed = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    base = os.path.join(shared_dir(spark), purpose, feed)
    return upsert.run_upsert(spark, os.path.join(data_dir, f"{table}.parquet"), schema, keys, order_col,
                             os.path.join(base, "table"), os.path.join(base, "progress"))


def listing_snapshot_stream(spark, data_dir):
    """Stream the listings into a latest-snapshot-per-film table."""
    return _stream_job(spark, data_dir, "listings", ["movie_id"], "scraped_at", "listing-stream")


def nomination_stream_upsert(spark, data_dir):
    """Stream the award feed into a latest-row-per-nomination table."""
    return _stream_job(spark, data_dir, "award_rows", ["nomid"], "loaded_at", "award-stream")


# --------------------------------------------------------------- clustered

def write_clustered_tables(spark, data_dir):
    """Store the seven clustered tables and report their row counts."""
    summary, _ = clustered.write_clustered_tables(warehouse_of(spark, data_dir),
                                                  scratch_dir(spark, "clustered"))
    return summary


# ------------------------------------------------------------ data quality

def export_quarantine(spark, data_dir):
    """Every rejected line of both CSV exports with the first rule it breaks."""
    lines = _lines(spark, data_dir)
    _, catalogue_bad = csv_export.parse_catalogue(lines)
    _, awards_bad = csv_export.parse_awards(lines)
    return catalogue_bad.unionByName(awards_bad)


def award_corrections(spark, data_dir):
    """Nominations whose outcome a later row of the feed changed."""
    return reports.award_corrections(tables.award_rows(spark, data_dir))
