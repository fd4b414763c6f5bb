"""Product recommendations based on item-to-item co-purchases.

Each product a buyer owns is paired with the ones purchased immediately before and after it, so the
row count is linear in the number of purchases rather than quadratic. Co-occurrences are counted per
owned product and per category, so rarely sold products can fall back on category-level signal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.events import filter_with_time_and_ids, key_is, unnest_params
from footfall.schema import DEVICE, TIME
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

# Shrinkage term: a product or category with this many co-occurrences gets half weight.
_SMOOTHING_LINKS = 100

# Weight of overall popularity, which determines the ranking when there are no co-occurrences.
_POPULARITY_WEIGHT = 0.1


def recommend_products(
    events: DataFrame,
    catalog: DataFrame,
    cutoff_ms: int,
    warehouse: Warehouse,
    top_k: int = 3,
) -> DataFrame:
    """Train on the purchases before the cutoff, store the model, and recommend to those buyers."""
    owned = materialize(
        get_owned_products(events.filter(F.col(TIME) < cutoff_ms), catalog)
    )
    affinities = warehouse.replace("product_affinities", fit_affinities(owned))
    popularity = warehouse.replace("product_popularity", fit_popularity(owned, catalog))
    return recommend(owned, affinities, popularity, top_k)


def get_owned_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``category`` and ``first_ms`` for each device and catalog product in its events."""
    return (
        unnest_params(filter_with_time_and_ids(events, DEVICE))
        .filter(key_is("product"))
        .groupBy(DEVICE, F.col("string_value").alias("product"))
        .agg(F.min(TIME).alias("first_ms"))
        .join(catalog.select("product", "category"), "product")
    )


def fit_affinities(owned: DataFrame) -> DataFrame:
    """Compute each product's smoothed co-occurrence share per ``cue`` (product or category)."""
    device_window = Window.partitionBy(DEVICE).orderBy("first_ms", "product")
    adjacent = F.array(
        F.lag("product").over(device_window), F.lead("product").over(device_window)
    )
    smoothed_total = F.sum("count").over(Window.partitionBy("cue")) + _SMOOTHING_LINKS
    return (
        owned.select(_cues().alias("cues"), adjacent.alias("beside"))
        .select("cues", F.explode("beside").alias("product"))
        .filter(F.isnotnull("product"))
        .select(F.explode("cues").alias("cue"), "product")
        .groupBy("cue", "product")
        .count()
        .select("cue", "product", (F.col("count") / smoothed_total).alias("affinity"))
    )


def fit_popularity(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalog product's ownership ``share`` and popularity ``rank``."""
    counts = catalog.join(owned.groupBy("product").count(), "product", "left").fillna(
        0, "count"
    )
    # One row per catalog product, so a single partition is enough.
    rank_window = Window.orderBy(F.desc("count"), "product")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        "product",
        F.zeroifnull(F.try_divide("count", F.sum("count").over(full_window))).alias(
            "share"
        ),
        F.row_number().over(rank_window).alias("rank"),
    )


def recommend(
    owned: DataFrame, affinities: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return the top products each device does not own. Identical baskets are scored once.

    A product with no affinity to the basket is scored by popularity alone, so only the most popular
    few can reach the top ``top_k`` and the rest of the catalog does not need to be scored.
    """
    baskets = owned.groupBy(DEVICE).agg(
        F.sort_array(F.collect_list(F.struct("product", "category"))).alias("basket")
    )
    unique_baskets = materialize(baskets.select("basket").distinct())
    related = (
        unique_baskets.select("basket", F.inline("basket"))
        .select("basket", F.explode(_cues()).alias("cue"))
        .join(affinities, "cue")
    )
    candidate_ranks = F.sequence(F.lit(1), F.size("basket") + top_k)
    popular = unique_baskets.withColumn("rank", F.explode(candidate_ranks)).join(
        popularity, "rank"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.zeroifnull("affinity") + _POPULARITY_WEIGHT * F.col("share"), 12)
    score_window = Window.partitionBy("basket").orderBy(F.desc("score"), "product")
    ranked = (
        related.unionByName(popular, allowMissingColumns=True)
        .filter(~F.array_contains("basket.product", F.col("product")))
        .groupBy("basket", "product")
        .agg(F.sum("affinity").alias("affinity"))
        .join(popularity, "product")
        .select("basket", "product", score.alias("score"))
        .withColumn("pick_no", F.row_number().over(score_window))
        .filter(F.col("pick_no") <= top_k)
    )
    return baskets.join(materialize(ranked), "basket").select(
        DEVICE, "pick_no", "product", "score"
    )


def _cues() -> Column:
    return F.array(
        F.struct(F.lit("product").alias("kind"), F.col("product").alias("name")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("name")),
    )
