"""The shop category of every logged product, learned from the crawled category pages.

The log does not say which category a product was listed in.  Products that were also seen on
kept category pages have a known one; a model of the words in their names and descriptions
gives it to the others.  A fifth of all names, chosen by checksum, is held out: the model never
sees their cards, which shows how far it can be trusted.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Word features per product, and the strength that keeps rare words from deciding alone.
FEATURES = 1 << 14
REGULARIZATION = 0.001


def held_out(name: Column) -> Column:
    """Whether a product is kept out of the training."""
    return F.crc32(name.cast("binary")) % 5 == 0


def listed_categories(cards: DataFrame) -> DataFrame:
    """The category in which each product was listed most often, the lowest at a tie.

    ``cards`` has a row per product card of a kept page: name and category_id.
    """
    counted = cards.groupBy("name", "category_id").agg(F.count(F.lit(1)).alias("cards"))
    best = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("cards"), "category_id"))
    return counted.withColumn("nth", best).where("nth = 1").select("name", F.col("category_id").alias("known_category_id"))


def _with_words(raw: DataFrame) -> DataFrame:
    """One row per product name with the words of its name and of its last description by text order."""
    texts = raw.where("name is not null").select("name", "description").distinct()
    products = texts.groupBy("name").agg(F.max("description").alias("description"))
    plain = F.split(F.lower(F.col("name")), " ")
    # The first word, which mostly says what the product is, counts as a word of its own.
    first = F.array(F.concat(F.lit("first="), plain[0]))
    described = F.split(F.lower(F.coalesce("description", F.lit(""))), r"[\s,;]+")
    return products.select("name", F.concat(first, plain, described).alias("words"))


def assign_shop_category(raw: DataFrame, listed: DataFrame) -> DataFrame:
    """Per distinct name: its known category, whether it is held out, and the category assigned.

    A known category is taken over unless the product is held out; all others are predicted.  If
    there is nothing to learn from, the prediction is null.  ``listed`` has the known categories.
    """
    features = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features")
    products = features.transform(_with_words(raw)).join(listed, "name", "left").withColumn("held_out", held_out(F.col("name")))
    known = products.where("known_category_id is not null and not held_out")
    # As many as the shop has categories.
    classes = sorted(row[0] for row in known.select("known_category_id").distinct().collect())
    if len(classes) > 1:
        numbers = F.array(*[F.lit(c) for c in classes])
        training = known.select("features", (F.array_position(numbers, F.col("known_category_id")) - 1).cast("double").alias("label"))
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=50).fit(training)
        predicted = F.get(numbers, F.col("prediction").cast("int"))
        products = model.transform(products)
    else:
        predicted = F.lit(classes[0] if classes else None).cast("int")
    own = F.when(~F.col("held_out"), F.col("known_category_id"))
    return products.select("name", "known_category_id", "held_out", F.coalesce(own, predicted).alias("category_id"))


def assignment_accuracy(assigned: DataFrame) -> DataFrame:
    """One row: held-out products with a known category, and the share that was given it."""
    tested = assigned.where("held_out and known_category_id is not null")
    right = F.avg((F.col("category_id") == F.col("known_category_id")).cast("double"))
    return tested.agg(F.count(F.lit(1)).alias("products"), right.alias("accuracy"))
