"""How good each scoring run's current scores are, hour by hour, while scores still come in.

A score counts from the moment it was submitted until the run's next one for the same
impression.  It therefore changes the summed loss at two moments only, and the table of changes
per hour is all that a late score has to correct: those of the impressions it concerns are taken
back and entered anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklog.operators.evaluate import log_loss_terms
from clicklog.schema import KEY
from clicklog.streaming.tables import VersionedTable


def loss_changes(scores: DataFrame, sign: int = 1) -> DataFrame:
    """(run_id, hour_start, scored, loss): by how much each hour's scores change the sums."""
    before = F.lag("loss").over(Window.partitionBy("run_id", KEY).orderBy("submitted_at"))
    steps = scores.select("run_id", F.date_trunc("hour", "submitted_at").alias("hour_start"),
                          F.when(before.isNull(), sign).otherwise(0).cast("bigint").alias("scored"),
                          (sign * (F.col("loss") - F.coalesce(before, F.lit(0.0)))).alias("loss"))
    return steps.groupBy("run_id", "hour_start").agg(F.sum("scored").alias("scored"), F.sum("loss").alias("loss"))


class ScoreboardSink:
    """``foreachBatch`` function that keeps all valid scores, and the changes they make, up to date.

    ``labels`` has columns instance_id and label.  Rows may come in any order and more than once.
    """

    def __init__(self, base: str, labels: DataFrame):
        self.labels = labels
        self.scores = VersionedTable(f"{base}/scores", "run_id string, instance_id bigint, submitted_at timestamp, score double, loss double")
        self.changes = VersionedTable(f"{base}/changes", "run_id string, hour_start timestamp, scored bigint, loss double")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known, changes = self.scores.read_before(spark, batch_id), self.changes.read_before(spark, batch_id)
        valid = batch.where(F.col("predicted_score").isNotNull() & ~F.isnan("predicted_score"))
        new = valid.join(self.labels, KEY).select("run_id", KEY, "submitted_at", F.col("predicted_score").alias("score"),
                                                  log_loss_terms(F.col("label"), F.col("predicted_score")).alias("loss"))
        merged = (known.unionByName(new).groupBy("run_id", KEY, "submitted_at")
                  .agg(F.max(F.struct("score", "loss")).alias("s")).select("run_id", KEY, "submitted_at", "s.*"))
        merged = self.scores.commit(merged, batch_id)
        touched = new.select("run_id", KEY).distinct()
        own = lambda scores: scores.join(touched, ["run_id", KEY], "left_semi")
        # An hour counts as soon as anything was submitted in it, valid or not.
        hours = batch.select("run_id", F.date_trunc("hour", "submitted_at").alias("hour_start"),
                             F.lit(0).cast("bigint").alias("scored"), F.lit(0.0).alias("loss")).distinct()
        everything = changes.unionByName(hours).unionByName(loss_changes(own(known), -1)).unionByName(loss_changes(own(merged)))
        self.changes.commit(everything.groupBy("run_id", "hour_start").agg(F.sum("scored").alias("scored"), F.sum("loss").alias("loss")),
                            batch_id)

    def scoreboard(self, spark) -> DataFrame:
        """(run_id, hour_start, scored, log_loss) at the end of each hour in which a run submitted anything."""
        upto = Window.partitionBy("run_id").orderBy("hour_start")  # one row per hour
        sums = self.changes.latest(spark).select("run_id", "hour_start", F.sum("scored").over(upto).alias("scored"),
                                                 F.sum("loss").over(upto).alias("loss"))
        return sums.select("run_id", "hour_start", "scored", F.when(F.col("scored") > 0, F.col("loss") / F.col("scored")).alias("log_loss"))
