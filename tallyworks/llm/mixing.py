"""Resampling of sources to target word counts using entropy balancing.

Among the sampling rates that meet every source's target, those with the lowest KL divergence from one copy per
document are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts are found by
minimising the convex dual with Newton's method, and the rates are then rounded to integer copy counts. Per-source
state stays in DataFrames throughout, so there is no limit on the number of sources.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.batches import limit_arrow_batch_size, split_words, text_udf
from tallyworks.llm.documents import body, identity, join_document_results
from tallyworks.llm.expressions import ASCII_WHITESPACE, index_range
from tallyworks.operators.running import with_prefix_sums
from tallyworks.plans.workspace import Workspace
from tallyworks.session import get_shuffle_parallelism

_HASH_RANGE = 1 << 31
# Newton's method stops once each source is within one word or this relative tolerance of its target.
_TOLERANCE = 1e-6

_ROUNDED_CELLS_SCHEMA = """
    group struct<source: string>, size bigint, source_size bigint, target double, rate double, extra bigint"""


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` in ``docs`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    ranked = with_prefix_sums(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], rank=lit(1)
    )
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


def with_mix_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.5,
    max_copies: int = 2,
    length_tilt: float = 1.0
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix.

    A budget of ``budget_share`` times the corpus word count is split across sources by ``weight``. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed by weight. Null is treated as a
    regular source, and sources without a positive weight get no budget. Long documents are repeated first when a source
    is upsampled and dropped first when it is downsampled. ``length_tilt`` is the power of the size in the exponent; 0
    samples uniformly within each source.

    Also adds ``size`` (whitespace-separated words), ``source_size``, the source's ``target`` and the unrounded ``rate``.
    Texts without words get zero copies. Duplicate rows are each counted and get the same number of copies. The result
    is independent of row order and partitioning.
    """
    if max_copies < 1 or budget_share < 0 or length_tilt < 0:
        raise ValueError(
            "max_copies must be at least 1; budget_share and length_tilt must not be negative."
        )
    word_count = text_udf(
        lambda texts: pa.array(split_words(texts, ASCII_WHITESPACE).counts), "bigint"
    )(body())
    # The same document can appear in two sources. Wrapping the source in a struct makes the join null-safe.
    join_key = struct(identity().alias("document"), _group().alias("group"))
    by_document = docs.select(
        join_key.alias("document"), word_count.alias("size")
    ).groupBy("document", "size")
    with Workspace(docs.sparkSession) as workspace, limit_arrow_batch_size(
        docs.sparkSession
    ):
        doc_sizes = workspace.store(
            by_document.agg(count("*").alias("rows")).withColumn(
                "group", col("document.group")
            )
        )
        cells = workspace.store(
            doc_sizes.groupBy("group", "size").agg(F.sum("rows").alias("rows"))
        )
        cells = cells.withColumn("exposure", F.pow("size", length_tilt))
        targets = _compute_source_targets(
            workspace, cells, weights, budget_share, max_copies
        )
        tilts = _solve_tilts(workspace, cells, targets, max_copies)
        cell_rates = cells.join(tilts, "group").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        rounded_cells = cell_rates.groupBy("group").applyInArrow(
            _round_cells, _ROUNDED_CELLS_SCHEMA
        )
        return join_document_results(
            docs, workspace.result(_allocate_copies(doc_sizes, rounded_cells)), join_key
        )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return docs.withColumn("copy", explode(index_range(col("copies"))))


def _group() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    workspace: Workspace,
    cells: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's size and target by water filling: uncapped sources get equal words per unit of weight."""
    source_weights = weights.groupBy(_group().alias("group")).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    source_sizes = cells.groupBy("group").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    sources = source_sizes.join(source_weights, "group", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    cap = col("source_size") * max_copies
    weight = col("weight")
    # Sources hit their caps in this order. Assuming too few or too many are capped underestimates the water level.
    saturation_order = [cap / weight, "group"]
    cumulative = with_prefix_sums(
        sources.filter(weight > 0),
        saturation_order,
        workspace,
        full=cap,
        full_weight=weight,
    )
    level = (budget_share * total_words - col("full")) / greatest(
        total_weight - col("full_weight"), weight
    )
    max_level = cumulative.agg(zeroifnull(F.max(level))).first()[0]
    return sources.select(
        "group",
        "source_size",
        least(cap.cast("double"), weight * max_level).alias("target"),
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("exposure")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _solve_tilts(
    workspace: Workspace, cells: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual with Newton's method (the Hessian is diagonal), bisecting when a step leaves the bracket."""
    tilt = col("tilt")
    target = col("target")
    residual = col("excess")
    cell_words = col("size") * col("rows")
    log_ratio = zeroifnull(log(try_divide(target, "source_size")))
    max_tilt = lit(math.log(max_copies) + 1)
    mean_exposure = try_divide(F.sum(cell_words * col("exposure")), F.sum(cell_words))
    exposures = cells.groupBy("group").agg(mean_exposure.alias("typical"))
    initial_tilt = when(target >= col("source_size") * max_copies, max_tilt).otherwise(
        log_ratio / col("typical")
    )
    state = workspace.store(
        targets.join(exposures, "group")
        .withColumns(
            {
                "tilt": initial_tilt,
                "low": least(log_ratio, lit(0.0)) - 1,
                "high": max_tilt,
            }
        )
        .drop("typical")
    )
    rate = _sampling_rate(max_copies)
    gradient = (F.sum(cell_words * rate) - target).alias("excess")
    curvature = F.sum(
        when(rate < max_copies, cell_words * rate * col("exposure"))
    ).alias("curvature")
    exceeds_tolerance = F.abs(residual) > greatest(target * _TOLERANCE, lit(1.0))
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(residual, "curvature")
    next_tilt = (
        when(~exceeds_tolerance, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    while True:
        observation = Observation()
        derivatives = (
            cells.join(state, "group").groupBy(state.columns).agg(gradient, curvature)
        )
        observed = derivatives.observe(
            observation, count_if(exceeds_tolerance).alias("unmet")
        )
        next_state = observed.withColumns({"tilt": next_tilt, "low": low, "high": high})
        state, prev_state = workspace.store(next_state.select(state.columns)), state
        workspace.release(prev_state)
        if not observation.get["unmet"]:
            return state


def _round_cells(cells: pa.Table) -> pa.Table:
    """Add ``extra`` to one source's cells: the number of rows that get one copy more than ``floor(rate)``.

    Rounding error is carried from longer documents to shorter ones. A source has one cell per distinct document
    size, so it has fewer than ``sqrt(2 * source_size)`` cells.
    """
    cells = cells.sort_by([("size", "descending")])
    extra_counts, carry = [], 0.0
    for size, n_rows, rate in zip(
        *(cells[name].to_pylist() for name in ("size", "rows", "rate"))
    ):
        carry += rate % 1 * size * n_rows
        extra_counts.append(min(max(round(carry / size), 0), n_rows) if rate % 1 else 0)
        carry -= extra_counts[-1] * size
    projected = cells.select(["group", "size", "source_size", "target", "rate"])
    return projected.append_column("extra", pa.array(extra_counts, pa.int64()))


def _allocate_copies(doc_sizes: DataFrame, rounded_cells: DataFrame) -> DataFrame:
    """Assign each cell's extra copies to its lowest-hash documents. Hash-range buckets (``lane``) split large cells."""
    cell_keys = ["group", "size"]
    n_buckets = get_shuffle_parallelism(doc_sizes.sparkSession)
    hashed = doc_sizes.withColumn("draw", pmod(xxhash64("document"), lit(_HASH_RANGE)))
    bucketed = hashed.withColumn("lane", floor(col("draw") * n_buckets / _HASH_RANGE))

    def count_preceding_rows(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(partition_cols).orderBy(*order_cols)
        ) - col("rows")

    bucket_counts = bucketed.groupBy(*cell_keys, "lane").agg(
        F.sum("rows").alias("rows")
    )
    bucket_offsets = bucket_counts.select(
        *cell_keys, "lane", count_preceding_rows(cell_keys, "lane").alias("ahead")
    ).join(rounded_cells, cell_keys)
    gets_extra = col("ahead") + count_preceding_rows(
        [*cell_keys, "lane"], "draw", "document"
    ) + col("rows") / 2 < col("extra")
    copies = (floor("rate") + gets_extra.cast("int")).cast("int").alias("copies")
    return bucketed.join(bucket_offsets, [*cell_keys, "lane"]).select(
        "document", "size", "source_size", "target", "rate", copies
    )
