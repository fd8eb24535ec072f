"""Mix data sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count, including the document, divided by the source's target. The mixture is all documents
sorted by finish time and truncated at the word budget. The target proportions therefore hold for every
contiguous range of the mixture as well as overall.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrank.config import SEED
from shelfrank.llm.running_totals import add_exclusive_running_totals
from shelfrank.llm.words import WORD_PATTERN
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.sources.scratch import materialize, temporary_checkpoints

SOURCE_KEY = [
    "unnamed",
    "name",
]  # non-null composite key for a source; sorts the null source last


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mixture.

    If ``weights`` is a mapping from source to weight, unlisted sources are excluded. If it is a sequence, the
    weights are assigned round-robin to the sources sorted by name, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0  # word budget as a multiple of the corpus word count
    max_epochs: int = 1  # maximum number of times a document can be sampled
    seed: int = SEED

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, positions`` for each input row.

    Sizes are word counts. The budget is allocated to sources by weight, but each ``target`` is capped at
    ``max_epochs`` times the source size and the excess is redistributed. ``taken`` is the number of words the
    document contributes to the mixture, and ``positions`` holds the starting word offset of each copy. Documents
    are never split and the budget is never exceeded. The result is independent of partitioning and row order.

    Null is treated as a regular source. Null, empty or blank texts have size 0 and are never sampled. Each row
    is a separate document, even with a null or duplicate id; finish-time ties are broken by source and id. Other
    columns are ignored, and empty input produces an empty result.
    """
    return _build_mixture(documents, config).drop("content")


def take_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``documents`` with all columns, each repeated as often as ``mix_sources`` samples it.

    Rows with the same id, source and text are interchangeable: one representative is used for all their copies.
    """
    count_exprs = count("*").alias("n_rows"), F.sum(size("positions")).alias("n_copies")
    copy_counts = materialize(
        _build_mixture(documents, config)
        .groupBy("content")
        .agg(*count_exprs)
        .filter("n_copies > 0")
    )
    keyed_rows = documents.select(
        _content_key().alias("content"), struct("*").alias("row")
    )
    duplicate_keys = copy_counts.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        sampled = keyed_rows.join(copy_counts, "content")
    else:
        unique_rows = salted_join(
            keyed_rows, copy_counts.filter("n_rows = 1"), ["content"]
        ).select("row", "n_copies")
        sampled = unique_rows.union(
            _split_repeated_rows(
                lookup_join(keyed_rows, duplicate_keys, ["content"]).dropDuplicates(
                    ["content"]
                )
            )
        )
    return sampled.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")


def _split_repeated_rows(rows: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Split large copy counts into chunks so that replicating a row is spread across tasks."""
    chunk_starts = explode(
        sequence(lit(0), col("n_copies") - 1, lit(chunk_size))
    ).alias("first")
    chunks = rows.select("*", chunk_starts).repartition("content", "first")
    return chunks.select("row", least(col("n_copies") - col("first"), lit(chunk_size)))


def _content_key() -> Column:
    """Build a non-null key from a row's id, source and text."""
    digest = xxhash64(
        col("source").cast("string"), isnull("source"), col("text").cast("string")
    )
    return concat_ws(":", col("doc_id").cast("string"), F.hex(digest))


def _build_mixture(documents: DataFrame, config: MixConfig) -> DataFrame:
    source = col("source").cast("string")
    word_counts = documents.select(
        col("doc_id").cast("bigint"),
        source.isNull().alias("unnamed"),
        coalesce(source, lit("")).alias("name"),
        coalesce(regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
        _content_key().alias("content"),
        monotonically_increasing_id().alias("row"),
    )
    with temporary_checkpoints():
        doc_sizes = materialize(word_counts)
        sources, budget = _compute_source_targets(doc_sizes, config)
        finish_times = _compute_finish_times(doc_sizes, sources, config)
        scheduled = add_exclusive_running_totals(
            finish_times,
            ["finish", *SOURCE_KEY, "content", "row"],
            {"position": col("size")},
        )
        within_budget = scheduled.filter(col("position") + col("size") <= budget)
        copy_positions = within_budget.groupBy("row").agg(
            sort_array(collect_list("position")).alias("positions")
        )
        positions = coalesce("positions", array())
        result = (
            lookup_join(doc_sizes, sources, SOURCE_KEY)
            .join(copy_positions, "row", "left")
            .select(
                "doc_id",
                when(~col("unnamed"), col("name")).alias("source"),
                "size",
                "source_size",
                "target",
                (size(positions) * col("size")).alias("taken"),
                positions.alias("positions"),
                "content",
            )
        )
        return materialize(result, keep=True)


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size``, ``target`` and ``words_before`` (in name order), and the word budget.

    Targets are allocated by water-filling: ``target = min(cap, weight * level)`` for a shared level. Sources
    reach their caps in ascending order of ``cap / weight``. Treating any prefix of that order as capped gives a
    lower bound on the level, and the true set of capped sources gives the highest bound.
    """
    source_sizes = materialize(
        doc_sizes.groupBy(*SOURCE_KEY).agg(F.sum("size").alias("source_size"))
    )
    ranked = add_exclusive_running_totals(
        source_sizes, SOURCE_KEY, {"rank": lit(1), "words_before": col("source_size")}
    )
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    sources = materialize(_add_source_weights(ranked, config.weights))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    budget = config.budget_share * (total_words or 0)
    prefix_sums = add_exclusive_running_totals(
        sources.filter(weight > 0),
        [cap / weight, *SOURCE_KEY],
        {"capped": cap, "spent": weight},
    )
    lower_bound = (budget - col("capped")) / greatest(
        lit(total_weight) - col("spent"), weight
    )
    level = prefix_sums.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(cap.cast("double"), weight * level)
    return (
        sources.select(
            *SOURCE_KEY, "source_size", "words_before", target.alias("target")
        ),
        budget,
    )


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if not isinstance(weights, Mapping):
        round_robin_weight = lit([float(weight) for weight in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
        return sources.withColumn("weight", round_robin_weight)
    rows = [
        (name is None, name or "", float(weight)) for name, weight in weights.items()
    ]
    weights_df = sources.sparkSession.createDataFrame(
        rows, "unnamed boolean, name string, weight double"
    )
    return sources.join(weights_df, SOURCE_KEY, "left").fillna(0.0, ["weight"])


def _compute_finish_times(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the virtual finish time for each document and epoch.

    Running totals for all queues come from a single range sort, which splits large sources across partitions.
    """
    epochs = explode(sequence(lit(1), lit(config.max_epochs))).alias("epoch")
    entries = doc_sizes.filter("size > 0").select(
        *SOURCE_KEY, "size", "content", "row", epochs
    )
    sort_keys = [
        *SOURCE_KEY,
        "epoch",
        xxhash64(lit(config.seed), "epoch", "content"),
        "content",
        "row",
    ]
    queued = materialize(
        add_exclusive_running_totals(entries, sort_keys, {"queued": col("size")})
    )
    cumulative_source_words = (
        col("queued") + col("size") - config.max_epochs * col("words_before")
    )
    finish_times = lookup_join(
        queued, sources.filter("target > 0"), SOURCE_KEY
    ).withColumn("finish", cumulative_source_words / col("target"))
    return materialize(
        finish_times.select("finish", *SOURCE_KEY, "content", "row", "size")
    )
