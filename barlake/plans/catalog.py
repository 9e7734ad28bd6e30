"""Strategy marketplace jobs: catalog listing, ratings, search and pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import catalog as cat
from barlake.sources.tables import read_table


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per published strategy version, from its metadata record and path."""
    return cat.read_catalog(read_table(spark, root, "model_catalog"))


def average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored plus newly submitted ratings per strategy: count, mean and stars."""
    return cat.average_ratings(read_table(spark, root, "model_catalog"),
                               read_table(spark, root, "rating_events"))


def write_extended_ratings(spark: SparkSession, root: str, out: str) -> None:
    """Write every metadata record with its extended ratings list as JSON lines."""
    records = cat.extended_records(read_table(spark, root, "model_catalog"),
                                   read_table(spark, root, "rating_events"))
    records.write.mode("overwrite").json(out)


def search_catalog(spark: SparkSession, root: str, name_query: str = "rsi",
                   user_query: str = "", min_rating: int = 3) -> DataFrame:
    """Strategies whose model and user names contain the queries and whose rounded
    rating reaches ``min_rating``."""
    return cat.search_catalog(read_catalog(spark, root), name_query, user_query, min_rating)


def paginate_catalog(spark: SparkSession, root: str, page: int = 1, size: int = 5) -> DataFrame:
    """One page of the catalog ordered by user, model and version."""
    return cat.paginate(read_catalog(spark, root), cat.CATALOG_KEYS, page, size)


_CATALOG = """
WITH c AS (
  SELECT string_split(metadata_path, '/') AS p, * FROM model_catalog),
cat AS (
  SELECT p[2] AS username, p[3] AS model_name, p[4] AS model_version, description, model_type,
         symbol, base_currency, frecuency, requirements, ratings,
         CAST(coalesce(len(ratings), 0) AS INTEGER) AS n_ratings, metadata_path
  FROM c WHERE len(p) = 5 AND p[1] = 'models' AND p[5] = 'metadata.json')
"""

READ_CATALOG_SQL = _CATALOG + """
SELECT username, model_name, model_version, description, model_type, symbol, base_currency,
       frecuency, requirements, ratings, n_ratings FROM cat
"""

AVERAGE_RATINGS_SQL = """
WITH stored AS (SELECT metadata_path, unnest(ratings) AS rating FROM model_catalog),
new AS (
  SELECT metadata_path, any_value(rating) AS rating FROM (
    SELECT DISTINCT rating_id, metadata_path, rating FROM rating_events
    WHERE rating BETWEEN 1 AND 5
      AND metadata_path IN (SELECT metadata_path FROM model_catalog))
  GROUP BY rating_id, metadata_path),
allr AS (SELECT * FROM stored UNION ALL SELECT * FROM new)
SELECT m.metadata_path, CAST(count(a.rating) AS INTEGER) AS n_ratings,
       avg(a.rating) AS mean_rating, CAST(floor(avg(a.rating)) AS INTEGER) AS stars
FROM model_catalog m LEFT JOIN allr a USING (metadata_path)
GROUP BY m.metadata_path
"""

SEARCH_CATALOG_SQL = _CATALOG + """
SELECT username, model_name, model_version, rating FROM (
  SELECT *, CAST(coalesce(round_even(list_sum(ratings) / nullif(len(ratings), 0), 0), 0)
                 AS INTEGER) AS rating
  FROM cat)
WHERE contains(lower(model_name), 'rsi') AND rating >= 3
"""

PAGINATE_CATALOG_SQL = _CATALOG + """
SELECT position, username, model_name, model_version, page_count FROM (
  SELECT row_number() OVER (ORDER BY username, model_name, model_version) AS position,
         username, model_name, model_version,
         CAST(ceil(count(*) OVER () / 5.0) AS BIGINT) AS page_count
  FROM cat)
WHERE position BETWEEN 1 AND 5
"""


def marketplace_listing(spark: SparkSession, root: str, start: str = "2024-01-01",
                        end: str = "2024-09-01") -> DataFrame:
    """Every published strategy version as the marketplace shows it: catalog fields,
    ratings (stored plus newly submitted) and the evaluation metrics of its
    signals for the same symbol and frequency over ``[start, end]`` (null when
    the strategy has published no signals)."""
    from pyspark.sql import functions as F
    from barlake.plans.backtests import evaluate_strategies

    records = read_table(spark, root, "model_catalog")
    listing = cat.read_catalog(records)
    paths = records.select("metadata_path", F.split("metadata_path", "/").alias("_p")).select(
        "metadata_path", F.element_at("_p", 2).alias("username"),
        F.element_at("_p", 3).alias("model_name"), F.element_at("_p", 4).alias("model_version"))
    ratings = cat.average_ratings(records, read_table(spark, root, "rating_events")) \
        .join(paths, "metadata_path").drop("metadata_path")
    metrics = evaluate_strategies(spark, root, start, end).drop("model_type")
    keys = ["username", "model_name", "model_version"]
    return (listing.drop("ratings", "n_ratings")
            .join(ratings, keys, "left")
            .join(metrics, [*keys, "symbol", "frecuency"], "left")
            .select(*keys, "model_type", "symbol", "frecuency", "description", "n_ratings",
                    "mean_rating", "stars", "final_balance", "total_return_pct", "sharpe",
                    "sortino", "win_ratio_pct", "max_drawdown_pct"))


def _marketplace_sql() -> str:
    from barlake.plans.backtests import EVALUATE_STRATEGIES_SQL
    return _CATALOG + """
, r AS (""" + AVERAGE_RATINGS_SQL + """),
ev AS (""" + EVALUATE_STRATEGIES_SQL + """)
SELECT c.username, c.model_name, c.model_version, c.model_type, c.symbol, c.frecuency,
       c.description, r.n_ratings, r.mean_rating, r.stars, ev.final_balance,
       ev.total_return_pct, ev.sharpe, ev.sortino, ev.win_ratio_pct, ev.max_drawdown_pct
FROM cat c LEFT JOIN r USING (metadata_path)
LEFT JOIN ev ON ev.username = c.username AND ev.model_name = c.model_name
  AND ev.model_version = c.model_version AND ev.symbol = c.symbol
  AND ev.frecuency = c.frecuency
"""


MARKETPLACE_LISTING_SQL = _marketplace_sql()
