"""Label-correcting searches, implemented as joins that iterate until convergence."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings, storage
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize, measure, create_scratch_folder
from hopline.plans.unions import union

# Fraction of pending rows below which it is worth splitting off finished searches.
_LOW_ACTIVITY_RATIO = 0.05


class ConvergenceError(RuntimeError):
    """Raised when an iteration has not converged after ``settings.MAX_PASSES`` passes."""


def iterate_until_converged(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    pending_condition: str,
    search: Sequence[str],
) -> DataFrame:
    """Apply ``step_fn`` until no row satisfies ``pending_condition``.

    Each pass is checkpointed to the shared folder and replaces the previous one, so a lost executor costs at most
    one pass. Once few rows are pending, every ``search`` without a pending row is written out as finished, so
    that a few long-running searches do not force all the others to be reprocessed on every pass.
    """
    spark = state.sparkSession
    max_passes = settings.MAX_PASSES.of(spark)
    previous_folder, finished_folders = None, []
    for _ in range(max_passes + 1):
        folder = create_scratch_folder(spark, "pass")
        state, metrics = measure(
            state,
            folder,
            n_rows=F.count("*"),
            n_pending=F.expr(f"count_if({pending_condition})"),
        )
        if previous_folder:
            previous_folder.remove()
        if not metrics["n_pending"]:
            paths = [storage.literal(part.path) for part in (*finished_folders, folder)]
            return spark.read.schema(state.schema).parquet(*paths)
        if metrics["n_pending"] < metrics["n_rows"] * _LOW_ACTIVITY_RATIO:
            active_searches = hint_join_by_size(
                state.where(pending_condition).select(*search).distinct(), state
            )
            finished_folders.append(create_scratch_folder(spark, "finished"))
            materialize(
                state.join(active_searches, list(search), "left_anti"),
                finished_folders[-1],
            )
            state = state.join(active_searches, list(search), "left_semi").select(
                state.columns
            )
        state, previous_folder = step_fn(state), folder
    raise ConvergenceError(
        f"Not settled after {max_passes} passes; raise {settings.MAX_PASSES.key}."
    )


def select_best_per_key(
    labels: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum label per key by ``order``, breaking ties by the other columns from left to right."""
    tiebreakers = [name for name in labels.columns if name not in (*keys, *order)]
    return (
        labels.groupBy(*keys)
        .agg(F.min(F.struct(*order, *tiebreakers)).alias("best"))
        .select(*keys, "best.*")
    )


def relax_labels(
    candidates: DataFrame, labels: DataFrame, keys: Sequence[str], cost: Sequence[str]
) -> DataFrame:
    """Merge candidates into labels. Only a strictly lower cost replaces a label and marks it ``fresh``."""
    combined = union(
        labels.withColumn("fresh", F.lit(False)),
        candidates.withColumn("fresh", F.lit(True)),
    )
    return select_best_per_key(combined, keys, [*cost, "fresh"])


def relax(
    start: DataFrame,
    search: Sequence[str],
    vertex: Sequence[str],
    cost: Sequence[str],
    expand: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the minimum-cost label of every ``vertex`` reachable by each ``search``.

    ``expand(frontier, labels)`` returns the candidates generated from the labels that improved in the last pass.
    """
    keys = [*search, *vertex]

    def relax_frontier(state: DataFrame) -> DataFrame:
        labels = state.drop("fresh")
        return relax_labels(
            expand(state.where("fresh").drop("fresh"), labels), labels, keys, cost
        )

    initial_labels = select_best_per_key(start, keys, cost).withColumn(
        "fresh", F.lit(True)
    )
    return iterate_until_converged(
        initial_labels, relax_frontier, "fresh", search
    ).drop("fresh")
