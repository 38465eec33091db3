"""Match competitor listings to our products with a classifier trained on reviewed pairs.

Competitors word the same goods their own way: other word order, their brand in front, half
a kilo for 500 g, no accents, a letter lost.  So a name is first cut into parts: its words, the
pack size it states and its variant number.  A listing is compared with products whose
parts are the same but for one, and a logistic regression decides which of them are the same goods.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ACCENTED, _PLAIN = "áäčďéěëíľĺňóôöőřŕšťúůüűýž", "aacdeeeillnoooorrstuuuuyz"
_SIZE, _VARIANT = r"(\d+(?:[.,]\d+)?)\s*(kg|g)\b", r"#\s*(\d+)"
FEATURES = ["words_shared", "letters_apart", "same_size", "same_variant", "same_grams"]


def _plain(text: Column) -> Column:
    return F.translate(F.lower(text), _ACCENTED, _PLAIN)


def name_parts(named: DataFrame, seller: str | None = None) -> DataFrame:
    """Add ``words`` (sorted, without the seller's own name), ``size`` in grams and ``variant``; null where a name states none."""
    name = _plain(F.col("name"))
    amount = F.replace(F.regexp_extract(name, _SIZE, 1), F.lit(","), F.lit(".")).try_cast("decimal(12,3)")
    size = F.when(F.regexp_extract(name, _SIZE, 2) == "kg", amount * 1000).otherwise(amount).cast("long")
    variant = F.nullif(F.regexp_extract(name, _VARIANT, 1), F.lit(""))
    rest = F.regexp_replace(F.regexp_replace(name, _VARIANT, " "), _SIZE, " ")
    words = F.array_distinct(F.split(rest, r"[^\p{L}\p{N}]+"))
    known = F.split(_plain(F.col(seller)), r"[^\p{L}\p{N}]+") if seller else F.array()
    return named.withColumns({"words": F.array_sort(F.array_except(words, F.concat(known, F.array(F.lit(""))))), "size": size, "variant": variant})


def _keys(named: DataFrame, key: str) -> DataFrame:
    """A row for all parts of a name together, and for all but each one."""
    parts = F.concat("words", F.array_compact(F.array(F.concat(F.lit("size "), "size"), F.concat(F.lit("variant "), "variant"))))
    left_out = F.explode(F.sequence(F.lit(-1), F.size("parts") - 1))
    return (named.select(key, parts.alias("parts")).filter(F.size("parts") > 0).select(key, "parts", left_out.alias("out"))
            .select(key, F.xxhash64(F.filter("parts", lambda _, i: i != F.col("out"))).alias("part_key")).distinct())


def candidate_pairs(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs (offer_id, fk_item) whose parts are equal, or would be with one part less or another one."""
    return _keys(listings, "offer_id").join(_keys(products, "fk_item"), "part_key").select("offer_id", "fk_item").distinct()


def pair_features(pairs: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Compare both names of each pair; 0.5 stands for what one side does not state."""
    sides = ["words", "size", "variant", "grams"]
    both = (pairs.join(listings.select("offer_id", *sides), "offer_id")
            .join(products.select("fk_item", *(F.col(c).alias(f"our_{c}") for c in sides)), "fk_item"))
    text, our_text = F.array_join("words", " "), F.array_join("our_words", " ")
    same = lambda c: F.when(F.col(c).eqNullSafe(F.col(f"our_{c}")), 1.0).when(F.col(c).isNull() | F.col(f"our_{c}").isNull(), 0.5).otherwise(0.0)
    return both.select(
        *pairs.columns,
        (F.size(F.array_intersect("words", "our_words")) / F.greatest(F.lit(1), F.size(F.array_union("words", "our_words")))).alias("words_shared"),
        (F.levenshtein(text, our_text) / F.greatest(F.lit(1), F.length(text), F.length(our_text))).alias("letters_apart"),
        same("size").alias("same_size"), same("variant").alias("same_variant"), same("grams").alias("same_grams"))


def train_matcher(reviews: DataFrame, listings: DataFrame, products: DataFrame) -> PipelineModel:
    """Fit on reviewed pairs (``offer_id``, ``fk_item``, ``is_match``); repeated rows count once."""
    rows = pair_features(reviews.select("offer_id", "fk_item", F.col("is_match").cast("double").alias("label")).distinct(), listings, products)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-3)]).fit(rows)


def best_products(model: PipelineModel, listings: DataFrame, products: DataFrame, least: float = 0.5) -> DataFrame:
    """The most likely product of each listing: ``offer_id``, ``fk_item``, ``probability``.

    Listings without a product of at least the probability ``least`` have no row.  Equally likely
    products all have one, as the catalog lists some goods more than once.
    """
    scored = model.transform(pair_features(candidate_pairs(listings, products), listings, products))
    likely = scored.select("offer_id", "fk_item", F.round(vector_to_array("probability")[1], 6).alias("probability")).filter(F.col("probability") >= least)
    highest = likely.groupBy("offer_id").agg(F.max("probability").alias("probability"))
    return likely.join(highest, ["offer_id", "probability"], "left_semi")


def matching_quality(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Precision and recall of matches (``offer_id``, ``fk_item``) on reviewed pairs."""
    judged = reviews.select("offer_id", "fk_item", "is_match").distinct().join(
        matches.select("offer_id", "fk_item", F.lit(True).alias("found")), ["offer_id", "fk_item"], "left")
    right = F.count_if(F.col("is_match") & F.col("found"))
    return judged.agg(F.count_if("found").alias("found"), F.count_if("is_match").alias("confirmed"), right.alias("right")).select(
        "found", "confirmed", F.try_divide("right", "found").alias("precision"), F.try_divide("right", "confirmed").alias("recall"))
