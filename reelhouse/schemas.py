"""Column layouts and declared limits of the source and warehouse tables."""

from __future__ import annotations

# Catalogue listing columns, in feed order (the feed adds scraped_at).
LISTING_COLUMNS = [
    "movie_id", "movie_name", "year", "certificate", "runtime", "genre",
    "rating", "director", "director_id", "star", "star_id", "votes",
    "gross_in_dollars",
]

# Award nomination columns, in feed order (the feed adds loaded_at).
AWARD_COLUMNS = [
    "nomid", "ceremony", "year", "class", "canonicalcategory", "category",
    "film", "filmid", "name", "nomineeids", "winner",
]

# Award columns in the order of the awards export, under its headers.
AWARD_HEADERS = {
    "ceremony": "Ceremony", "year": "Year", "class": "Class", "canonicalcategory": "CanonicalCategory",
    "category": "Category", "nomid": "NomId", "film": "Film", "filmid": "FilmId", "name": "Name",
    "nomineeids": "NomineeIds", "winner": "Winner",
}

# Spark types of the catalogue columns.
LISTING_TYPES = {
    "movie_id": "string", "movie_name": "string", "year": "int",
    "certificate": "string", "runtime": "string", "genre": "string",
    "rating": "decimal(2,1)", "director": "string", "director_id": "string",
    "star": "string", "star_id": "string", "votes": "int",
    "gross_in_dollars": "bigint",
}

# Declared text limits (characters) of the catalogue source table.
LISTING_LIMITS = {
    "movie_id": 20, "movie_name": 100, "certificate": 100, "runtime": 50,
    "director_id": 70, "star": 400, "star_id": 1000,
}

# Declared text limits (characters) of the award source table.
AWARD_LIMITS = {
    "year": 20, "nomid": 20, "film": 200, "filmid": 20, "nomineeids": 150,
}

# Columns of the film table kept by the warehouse (no year, genre or people).
IMDB_MOVIE_COLUMNS = [
    "movie_id", "movie_name", "certificate", "runtime", "rating", "votes",
    "gross_in_dollars",
]

# Declared text limits of imdb_movies, checked on inserts.
IMDB_MOVIE_LIMITS = {"movie_id": 20, "movie_name": 100, "certificate": 100, "runtime": 50}

# Declared text limits of the director and nominee tables, checked on inserts.
DIRECTOR_LIMITS = {"director_id": 70}
MOVIE_DIRECTOR_LIMITS = {"movie_id": 20, "director_id": 70}
NOMINEE_LIMITS = {"nomineeids": 150, "nominee_type": 20}

# Award columns of the dashboard frame, with the ceremony year renamed.
DASHBOARD_AWARD_COLUMNS = [
    "nomid", "ceremony", "oscar_year", "class", "canonicalcategory",
    "category", "film", "filmid", "name", "nomineeids", "winner",
]

DASHBOARD_COLUMNS = LISTING_COLUMNS + ["movie_name_clean"] + DASHBOARD_AWARD_COLUMNS

# Text of the audit log rows.
DELETE_ACTION = "DELETE MOVIE"
INSERT_ACTION = "INSERT MOVIE"
FAILED_STATUS = "FAILED"
SUCCESS_STATUS = "SUCCESS"
DELETE_BLOCKED_MESSAGE = "Movie has oscar nominations — deletion cannot be performed"
