"""Strategy marketplace catalog: metadata records, ratings, search and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_KEYS = ["username", "model_name", "model_version"]
METADATA_FIELDS = ["description", "model_type", "symbol", "base_currency", "frecuency",
                   "requirements", "ratings"]


def read_catalog(records: DataFrame) -> DataFrame:
    """One row per ``models/<user>/<name>/<version>/metadata.json`` record.

    Paths with any other shape are ignored; names keep their case, spaces and
    accents.  ``n_ratings`` is the length of the stored list.
    """
    parts = F.split(F.col("metadata_path"), "/")
    valid = ((F.size(parts) == 5) & (F.element_at(parts, 1) == "models")
             & (F.element_at(parts, 5) == "metadata.json"))
    return (records.withColumn("_p", parts).filter(valid)
            .select(F.element_at("_p", 2).alias("username"),
                    F.element_at("_p", 3).alias("model_name"),
                    F.element_at("_p", 4).alias("model_version"),
                    *METADATA_FIELDS,
                    F.coalesce(F.size("ratings"), F.lit(0)).cast("int").alias("n_ratings")))


def valid_new_ratings(records: DataFrame, events: DataFrame) -> DataFrame:
    """Submitted ratings that count: integers 1 to 5 on a catalog record, one per
    rating id (stored copies collapse)."""
    known = records.select("metadata_path")
    ok = (events.filter(F.col("rating").between(1, 5))
          .groupBy("rating_id")
          .agg(F.first("metadata_path").alias("metadata_path"), F.first("rating").alias("rating"),
               F.first("rated_at").alias("rated_at")))
    return ok.join(known, "metadata_path", "left_semi")


def average_ratings(records: DataFrame, events: DataFrame) -> DataFrame:
    """Stored plus new ratings per record: count, mean and stars (floor of the mean)."""
    stored = records.select("metadata_path", F.explode_outer("ratings").alias("rating"))
    new = valid_new_ratings(records, events).select("metadata_path", "rating")
    allr = stored.unionByName(new)
    return (allr.groupBy("metadata_path")
            .agg(F.count("rating").cast("int").alias("n_ratings"),
                 F.avg("rating").alias("mean_rating"))
            .withColumn("stars", F.floor("mean_rating").cast("int")))


def extended_records(records: DataFrame, events: DataFrame) -> DataFrame:
    """Metadata records with the counted new ratings appended to their lists, in
    submission order, ready to be written back."""
    new = (valid_new_ratings(records, events)
           .groupBy("metadata_path")
           .agg(F.sort_array(F.collect_list(F.struct("rated_at", "rating_id", "rating")))
                .alias("_new")))
    return (records.join(new, "metadata_path", "left")
            .withColumn("ratings", F.concat(F.coalesce("ratings", F.array().cast("array<int>")),
                                            F.coalesce(F.transform("_new", lambda s: s["rating"]),
                                                       F.array().cast("array<int>"))))
            .drop("_new"))


def search_catalog(catalog: DataFrame, name_query: str = "", user_query: str = "",
                   min_rating: int = 0) -> DataFrame:
    """Case-insensitive substring search on model and user names with a minimum
    rating (the stored mean rounded half to even; unrated counts as 0)."""
    total = F.aggregate("ratings", F.lit(0).cast("long"), lambda acc, x: acc + x)
    mean = F.try_divide(total.cast("double"), F.size("ratings").cast("double"))
    rating = F.coalesce(F.bround(mean, 0).cast("int"), F.lit(0))
    return (catalog.withColumn("rating", rating)
            .filter(F.lower("model_name").contains(name_query.lower())
                    & F.lower("username").contains(user_query.lower())
                    & (F.col("rating") >= min_rating))
            .select(*CATALOG_KEYS, "rating"))


def paginate(df: DataFrame, order, page: int = 1, size: int = 5) -> DataFrame:
    """One page of ``df`` in ``order`` with 1-based positions and the page count
    (rounded up, so a full last page adds no empty page)."""
    order = list(order)
    start = (page - 1) * size
    pages = df.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("long").alias("page_count"))
    page_rows = df.orderBy(*order).offset(start).limit(size)
    # The page holds at most ``size`` rows, so numbering it needs no partition key.
    numbered = page_rows.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + start).cast("long"))
    return numbered.crossJoin(F.broadcast(pages)).select("position", *order, "page_count")
