"""How rating, votes, year and genre relate to winning an award.

A logistic regression over the whole catalogue.  The fitted model is a small
table with one row per term, so films that were not in the catalogue can be scored
with built-in functions:

* ``intercept``: only ``weight``;
* ``rating``, ``votes`` (as ln(1 + votes)) and ``year``: ``mean`` stands in for a missing
  value, and ``(value - mean) / spread`` is weighed (0 where ``spread`` is 0);
* ``genre: <name>``: ``weight`` for each genre that the film has.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import freeze

MEASURES = ["rating", "votes", "year"]
TERMS = "term string, mean double, spread double, weight double"


def measure(name: str) -> Column:
    """A film's number behind a term; NULL if it is missing.  Votes below 0 count as 0."""
    value = F.col(name).cast("double")
    return F.when(value.isNotNull(), F.log1p(F.greatest(value, F.lit(0.0)))) if name == "votes" else value


def scaled(name: str, mean: float, spread: float) -> Column:
    if not spread:
        return F.lit(0.0)
    return (F.coalesce(measure(name), F.lit(mean)) - mean) / spread


def films_with_outcome(films: DataFrame, film_genres: DataFrame, awards: DataFrame) -> DataFrame:
    """``movie_id, rating, votes, year, genres, won`` of every film; won is 1 if an award with its id was won."""
    genres = film_genres.groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    winners = awards.where("winner and filmid is not null").select(F.col("filmid").alias("movie_id")).distinct()
    none = F.array().cast("array<string>")
    return (films.select("movie_id", *MEASURES).join(genres, "movie_id", "left")
            .join(winners.withColumn("_won", F.lit(1)), "movie_id", "left")
            .select("movie_id", *MEASURES, F.coalesce("genres", none).alias("genres"), F.coalesce("_won", F.lit(0)).alias("won")))


def fit(films: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """The terms of the model that minimise the mean log loss plus ``penalty`` times the squared weights.

    ``films`` as from ``films_with_outcome``.  The genre names, a few dozen, and
    the three means and spreads are all that reaches the driver.  Where all films
    have the same outcome, the model is an intercept alone, of infinite size.
    """
    spark = films.sparkSession
    genres = sorted(r.genre for r in films.select(F.explode("genres").alias("genre")).distinct().collect())
    wins, n, *means = films.agg(F.sum("won"), F.count(F.lit(1)), *(F.avg(measure(c)) for c in MEASURES)).first()
    if not n:
        return spark.createDataFrame([], TERMS)
    if wins in (0, n):
        return spark.createDataFrame([("intercept", None, None, float("inf") if wins else float("-inf"))], TERMS)
    means = [0.0 if m is None else m for m in means]
    # A film without the value has the mean, so it adds to the number of films but not to the spread.
    spreads = films.agg(*(F.sqrt(F.sum(F.coalesce(F.pow(measure(c) - m, F.lit(2)), F.lit(0.0))) / n)
                          for c, m in zip(MEASURES, means, strict=True))).first()
    spreads = [s if s > 1e-12 * max(1.0, abs(m)) else 0.0 for s, m in zip(spreads, means, strict=True)]
    numbers = [scaled(*term) for term in zip(MEASURES, means, spreads, strict=True)]
    names = F.lit(genres) if genres else F.array().cast("array<string>")
    flags = F.transform(names, lambda g: F.array_contains("genres", g).cast("double"))
    rows = films.select(F.col("won").cast("double").alias("label"), array_to_vector(F.concat(F.array(*numbers), flags)).alias("features"))
    # The library halves the squared weights.
    model = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000).fit(
        freeze(rows))
    weights = [float(w) for w in model.coefficients]
    terms = [("intercept", None, None, float(model.intercept)),
             *zip(MEASURES, means, spreads, weights[:3], strict=True),
             *((f"genre: {g}", None, None, w) for g, w in zip(genres, weights[3:], strict=True))]
    return spark.createDataFrame(terms, TERMS)


def score(films: DataFrame, terms: DataFrame) -> DataFrame:
    """``films`` with ``win_probability`` by a fitted model; genres that it does not know weigh nothing."""
    known = {r.term: r for r in terms.collect()}  # a few dozen rows
    weights = {t.removeprefix("genre: "): r.weight for t, r in known.items() if t.startswith("genre: ")}
    logit = F.lit(known["intercept"].weight if known else None).cast("double")
    for name in MEASURES:
        if name in known:
            term = known[name]
            logit += term.weight * scaled(name, term.mean, term.spread)
    if weights:
        table = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
        logit += F.aggregate("genres", F.lit(0.0), lambda total, g: total + F.coalesce(F.try_element_at(table, g), F.lit(0.0)))
    return films.withColumn("win_probability", 1 / (1 + F.exp(-logit)))
