"""Jobs over handed-in scores: validation, submission files, hold-out metrics per scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.functions.timeparts import day_of_month
from clicklog.operators import blend, evaluate
from clicklog.plans.impressions import kept_train
from clicklog.session import cut_lineage, work_path
from clicklog.sources.tables import read_table
from clicklog.sources.writers import write_delimited
from clicklog.schema import KEY, LABEL

HOLDOUT_DAY = 24


def holdout_labels(spark: SparkSession, data_dir: str, day: int = HOLDOUT_DAY) -> DataFrame:
    """(instance_id, label) of the kept labelled rows of the hold-out day."""
    return (kept_train(spark, data_dir, []).where(day_of_month("context_timestamp") == day)
            .select(KEY, F.col(LABEL).alias("label")))


def scored_rows(spark: SparkSession, data_dir: str, day: int = HOLDOUT_DAY) -> DataFrame:
    """(run_id, instance_id, score, label): non-null submitted scores that have a label."""
    subs = (read_table(spark, data_dir, "submissions")
            .where(F.col("predicted_score").isNotNull())
            .select("run_id", KEY, F.col("predicted_score").alias("score")))
    return subs.join(holdout_labels(spark, data_dir, day), KEY)


def holdout_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.log_loss(scored_rows(spark, data_dir), ["run_id"])


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.accuracy(scored_rows(spark, data_dir), ["run_id"])


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(scored_rows(spark, data_dir), ["run_id"])


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.auc(scored_rows(spark, data_dir), ["run_id"])


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.calibration(scored_rows(spark, data_dir), ["run_id"])


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_table(spark, data_dir, "submissions")
    return subs.select("run_id", KEY, "predicted_score",
                       evaluate.threshold(F.col("predicted_score")).alias("predicted_label"))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per run (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    s = F.col("predicted_score")
    subs = read_table(spark, data_dir, "submissions").where(s.isNotNull() & ~F.isnan(s))
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return (subs.groupBy("run_id").agg(q.alias("_q"))
                .select("run_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")))


def expected_ids(spark: SparkSession, data_dir: str, day: int = HOLDOUT_DAY) -> DataFrame:
    """Ids a run should score: all test_log ids and the train_log ids of the hold-out day."""
    test_ids = read_table(spark, data_dir, "test_log").select(KEY)
    train_ids = (read_table(spark, data_dir, "train_log")
                 .where(day_of_month("context_timestamp") == day).select(KEY))
    return test_ids.unionByName(train_ids).distinct()


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, distinct ids, repeated ids, unknown ids, missing ids, null and out-of-range scores."""
    s = F.col("predicted_score")
    subs = read_table(spark, data_dir, "submissions")
    per_row = subs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(s.isNull(), F.lit(1))).alias("null_scores"),
        F.count(F.when(s.isNotNull() & (F.isnan(s) | (s < 0) | (s > 1)), F.lit(1))).alias("out_of_range"))
    per_id = subs.groupBy("run_id", KEY).agg(F.count(F.lit(1)).alias("_n"),
                                             F.max(s.isNotNull().cast("int")).alias("_scored"))
    expected = expected_ids(spark, data_dir).withColumn("_expected", F.lit(True))
    flagged = per_id.join(expected, KEY, "left")
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("_n") >= 2, F.lit(1))).alias("repeated_ids"),
        F.count(F.when(F.col("_expected").isNull(), F.lit(1))).alias("unknown_ids"),
        F.count(F.when(F.col("_expected").isNotNull() & (F.col("_scored") == 1), F.lit(1))).alias("_covered"))
    n_expected = expected.count()  # one number
    out = per_row.join(per_run, "run_id")
    return out.select("run_id", F.col("rows").cast("bigint"), F.col("distinct_ids").cast("bigint"),
                      F.col("repeated_ids").cast("bigint"), F.col("unknown_ids").cast("bigint"),
                      (F.lit(n_expected) - F.col("_covered")).cast("bigint").alias("missing_ids"),
                      F.col("null_scores").cast("bigint"), F.col("out_of_range").cast("bigint"))


def submission_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, instance_id, predicted_score) for every run and every requested test id.

    A run's score for an id is its largest non-null score, 0 if it has none.  The
    per-id scores are pivoted to one column per run and joined to the requests on
    the id (an equi-join), then unpivoted: no product of runs and requests is formed
    by a join.
    """
    subs = read_table(spark, data_dir, "submissions")
    runs = [r["run_id"] for r in subs.select("run_id").distinct().orderBy("run_id").collect()]
    requests = read_table(spark, data_dir, "test_log").select(KEY).distinct()
    wide = (subs.where(F.col("predicted_score").isNotNull())
                .groupBy(KEY).pivot("run_id", runs).agg(F.max("predicted_score")))
    joined = requests.join(wide, KEY, "left")
    cells = F.explode(F.array(*[F.struct(F.lit(r).alias("run_id"),
                                         F.coalesce(F.col(f"`{r}`"), F.lit(0.0)).alias("predicted_score"))
                                for r in runs])) if runs else F.explode(F.array().cast(
                                    "array<struct<run_id:string,predicted_score:double>>"))
    return joined.select(KEY, cells.alias("_c")).select("_c.run_id", KEY, "_c.predicted_score")


def submission_file_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one space-separated file set per run (header ``instance_id predicted_score``)."""
    table = submission_table(spark, data_dir)
    target = out_dir or work_path(spark, "submissions_by_run")
    write_delimited(table, target, partition_by=["run_id"])
    return table


def usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, instance_id, score): a run's largest score from 0 to 1 for an id; others count as absent."""
    score = F.col("predicted_score")
    return (read_table(spark, data_dir, "submissions").where(score.between(0, 1) & ~F.isnan(score))
            .groupBy("run_id", KEY).agg(F.max(score).alias("score")))


def score_arrays(scores: DataFrame, runs: list[str]) -> DataFrame:
    """(instance_id, scores): one score per run, the mean of the others standing in for an absent one."""
    own = F.map_from_entries(F.collect_list(F.struct("run_id", "score")))
    return (scores.groupBy(KEY).agg(F.avg("score").alias("_mean"), own.alias("_own"))
            .select(KEY, F.array(*[F.coalesce(F.try_element_at("_own", F.lit(r)), "_mean") for r in runs]).alias("scores")))


def blended_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of all runs averaged under the weights that do best on the hold-out day.

    Writes the submission file, and the weights and the blend's hold-out loss beside it.
    """
    scores = cut_lineage(usable_scores(spark, data_dir))
    runs = [r.run_id for r in read_table(spark, data_dir, "submissions").select("run_id").distinct().orderBy("run_id").collect()]
    requests = read_table(spark, data_dir, "test_log").select(KEY).distinct()
    base = out_dir or work_path(spark, "blended_submission")
    if not runs:
        out = requests.select(KEY, F.lit(0.0).alias("predicted_score"))
        write_delimited(out, f"{base}/submission")
        return out
    arrays = cut_lineage(score_arrays(scores, runs))
    fitted = cut_lineage(arrays.join(holdout_labels(spark, data_dir), KEY).select("scores", "label"))
    weights = blend.blend_weights(fitted, len(runs))
    out = cut_lineage(requests.join(arrays, KEY, "left").select(
        KEY, F.coalesce(blend.weighted("scores", weights), F.lit(0.0)).alias("predicted_score")))
    write_delimited(out, f"{base}/submission")
    loss = fitted.agg(F.avg(evaluate.log_loss_terms(F.col("label"), blend.weighted("scores", weights)))).head()[0]
    spark.createDataFrame([(r, float(w), loss) for r, w in zip(runs, weights)], "run_id string, weight double, log_loss double") \
        .write.mode("overwrite").json(f"{base}/weights")
    return out


def calibrated_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's scores corrected by the rising function that fits the hold-out day's purchases best.

    Writes one submission file per run, and each run's hold-out loss before and after.
    """
    scores = cut_lineage(usable_scores(spark, data_dir))
    fitted = cut_lineage(scores.join(holdout_labels(spark, data_dir), KEY))
    requests = cut_lineage(read_table(spark, data_dir, "test_log").select(KEY).distinct())
    base = out_dir or work_path(spark, "calibrated_submission")
    runs = [r.run_id for r in read_table(spark, data_dir, "submissions").select("run_id").distinct().orderBy("run_id").collect()]
    out = losses = None
    for run in runs:
        model = blend.rising_fit(fitted.where(F.col("run_id") == run))
        correct = lambda df: (df.withColumn("predicted_score", F.col("score")) if model is None
                              else model.setPredictionCol("predicted_score").transform(df))
        own = requests.join(correct(scores.where(F.col("run_id") == run)), KEY, "left").select(
            F.lit(run).alias("run_id"), KEY, F.col("score").alias("raw_score"),
            F.coalesce("predicted_score", F.lit(0.0)).alias("predicted_score"))
        loss = correct(fitted.where(F.col("run_id") == run)).agg(
            F.lit(run).alias("run_id"), F.avg(evaluate.log_loss_terms(F.col("label"), F.col("score"))).alias("before"),
            F.avg(evaluate.log_loss_terms(F.col("label"), F.col("predicted_score"))).alias("after"))
        out, losses = (own, loss) if out is None else (out.unionByName(own), losses.unionByName(loss))
    if out is None:
        return spark.createDataFrame([], "run_id string, instance_id bigint, raw_score double, predicted_score double")
    out = cut_lineage(out)
    write_delimited(out.select("run_id", KEY, "predicted_score"), f"{base}/submissions", partition_by=["run_id"])
    losses.write.mode("overwrite").json(f"{base}/log_loss")
    return out
