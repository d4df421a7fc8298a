"""Analysis of the hyperparameter search log. A search is one run of one model family."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_finite
from panelcast.operators.profiles import within_correlation
from panelcast.schemas import MODEL_FAMILIES, HYPERPARAMETERS, SEARCH_KEY

TRIALS_PER_BLOCK = 16_384


def best_trials(trials: DataFrame) -> DataFrame:
    """Return each search's lowest-scoring trial and trial counts. Ties go to the earliest trial."""
    is_finished = is_finite("score")
    return (
        trials.distinct()
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min(
                F.when(is_finished, F.struct("score", "trial_no", *HYPERPARAMETERS))
            ).alias("best"),
            F.count_if(is_finished).cast("int").alias("n_finished"),
            F.count_if(~is_finished).cast("int").alias("n_failed"),
        )
        .filter(F.col("n_finished") > 0)
        .select(*SEARCH_KEY, "best.*", "n_finished", "n_failed")
        .select(
            *SEARCH_KEY, "trial_no", *HYPERPARAMETERS, "score", "n_finished", "n_failed"
        )
    )


def search_progress(trials: DataFrame) -> DataFrame:
    """Return the running best score at each trial and its gap to the search's final best score.

    Long searches are partitioned into blocks of trial numbers, and only each block's best result
    is carried forward to later blocks.
    """
    results_df = trials.select(
        *SEARCH_KEY,
        "trial_no",
        F.floor(F.col("trial_no") / TRIALS_PER_BLOCK).alias("block"),
        F.when(is_finite("score"), F.struct("score", "trial_no")).alias("result"),
    ).distinct()
    search_window = Window.partitionBy(*SEARCH_KEY)
    preceding_window = search_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks_df = (
        results_df.groupBy(*SEARCH_KEY, "block")
        .agg(F.min("result").alias("result"))
        .select(
            *SEARCH_KEY,
            "block",
            F.min("result").over(preceding_window).alias("before"),
            F.min("result.score").over(search_window).alias("final_score"),
        )
    )
    block_window = Window.partitionBy(*SEARCH_KEY, "block").orderBy("trial_no")
    return (
        results_df.withColumn("best", F.min("result").over(block_window))
        .join(blocks_df, [*SEARCH_KEY, "block"])
        .withColumn("best", F.least("before", "best"))
        .select(
            *SEARCH_KEY,
            "trial_no",
            F.col("best.score").alias("best_so_far"),
            F.col("best.trial_no").alias("best_trial_no"),
            F.col("best.trial_no").eqNullSafe(F.col("trial_no")).alias("improved"),
            (F.col("best.score") - F.col("final_score")).alias("remaining_gain"),
        )
    )


def find_pending_trials(trials: DataFrame, n_trials: int) -> DataFrame:
    """Return the unfinished trial numbers below ``n_trials`` for each logged search."""
    is_finished = is_finite("score") & F.col("trial_no").between(0, n_trials - 1)
    pending = F.array_except(F.sequence(F.lit(0), F.lit(n_trials - 1)), "finished")
    return (
        trials.filter(F.col("model_family").isin(*MODEL_FAMILIES))
        .groupBy(*SEARCH_KEY)
        .agg(F.collect_set(F.when(is_finished, F.col("trial_no"))).alias("finished"))
        .select(*SEARCH_KEY, F.explode(pending).alias("trial_no"))
    )


def parameter_sensitivity(trials: DataFrame) -> DataFrame:
    """Correlate finished trials' scores with each hyperparameter within searches, per model family.

    Scores and learning rates are log-transformed so that searches on data of any scale can be
    pooled. A negative ``correlation`` means that higher values scored better.
    """
    log_score = F.log("score")
    param_cols = {name: F.col(name) for name in HYPERPARAMETERS}
    param_cols["learning_rate"] = F.log("learning_rate")
    finished_df = trials.filter(is_finite("score") & (F.col("score") > 0)).distinct()
    corr_df = within_correlation(
        finished_df, SEARCH_KEY, "model_family", param_cols, log_score
    )
    return corr_df.toDF(
        "model_family", "parameter_name", "n_trials", "slope", "correlation"
    )
