"""Bot scoring for users whose events arrived without a bot flag.

Per-user features come from the log alone: how often the user's names look like a bot's, how
many records the user has, over how many sites, and how many per active hour. A logistic
regression (Spark ML, trained distributed) learns from users whose records carry flags, labelled
by the flag most of their flagged records carry. A user's score blends the model's probability
with the user's own flag history, so a user who is flagged in other records is scored mostly by
those flags and an unflagged user by the model alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that contain "bot" as a word part, in any case, e.g. "MapBot" or "bot-archiver".
BOT_NAME_PATTERN = r"(?i)bot"

FEATURES = ["bot_name_share", "log_records", "log_sites", "log_rate"]


def user_features(records: DataFrame) -> DataFrame:
    """One row per user id: flag counts and the model's features."""
    users = records.filter(F.col("user_id").isNotNull())
    hour = F.floor(F.unix_seconds("log_time") / 3600)
    stats = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_bot") == F.lit(True)).alias("flagged_bot"),
        F.count_if(F.col("is_bot") == F.lit(False)).alias("flagged_human"),
        F.count_if(F.col("is_bot").isNull()).alias("unflagged"),
        F.avg(F.coalesce(F.col("user_name").rlike(BOT_NAME_PATTERN), F.lit(False)).cast("double"))
        .alias("bot_name_share"),
        F.approx_count_distinct("domain").alias("sites"),
        F.approx_count_distinct(hour).alias("hours"),
    )
    return stats.select(
        "*",
        F.log1p("records").alias("log_records"),
        F.log1p("sites").alias("log_sites"),
        F.log1p(F.col("records") / F.greatest(F.col("hours"), F.lit(1))).alias("log_rate"),
    )


def bot_flag_classifier(records: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """Score every user with at least one unflagged record: ``bot_score`` in [0, 1] and
    ``is_bot_predicted`` (score at least 0.5)."""
    features = user_features(records)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    flagged = features.filter((F.col("flagged_bot") + F.col("flagged_human")) > 0).withColumn(
        "label", (F.col("flagged_bot") >= F.col("flagged_human")).cast("double")
    )
    targets = features.filter(F.col("unflagged") > 0)
    classes = [r["label"] for r in flagged.select("label").distinct().collect()]
    if len(classes) == 2:
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(flagged))
        scored = model.transform(assembler.transform(targets)).withColumn(
            "_p", vector_to_array("probability")[1]
        )
    else:
        # Without both kinds of flagged users there is nothing to learn: every user gets the
        # one label seen, or an even prior when no user is flagged.
        prior = classes[0] if classes else 0.5
        scored = targets.withColumn("_p", F.lit(float(prior)))
    flags = F.col("flagged_bot") + F.col("flagged_human")
    score = (F.col("flagged_bot") + F.lit(prior_weight) * F.col("_p")) / (flags + F.lit(prior_weight))
    # An even split of a user's own flags counts as a bot, whatever the model says.
    tie = (F.col("flagged_bot") == F.col("flagged_human")) & (F.col("flagged_bot") > 0)
    score = F.when(tie, F.greatest(score, F.lit(0.5))).otherwise(score)
    return scored.select(
        "user_id",
        score.cast("double").alias("bot_score"),
        (score >= 0.5).alias("is_bot_predicted"),
    )
