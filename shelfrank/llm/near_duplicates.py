"""Groups of near-duplicate documents, by min-max hashing.

Bands of the signatures put similar documents into common buckets. Every two members of a bucket end up
either connected or shown to be unlike, yet no bucket is expanded into its pairs:

1. Documents with equal sets are represented by one of them.
2. Each member is compared with the most central one of its bucket, which connects a group of copies.
3. With another component, a member shares at most those of its shingles that occur outside its own. It is
   dismissed if they would not even link it to the bucket's smallest member, and else compared with that one.
   This settles the documents that met because of a common passage or template.
4. Those still outside their bucket's largest component are compared with the rest, in tiles of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfrank.config import SEED
from shelfrank.frames import union_all
from shelfrank.llm.components import EDGE_SCHEMA, connected_components, stars
from shelfrank.llm.corpus import (
    KEY_COLUMNS,
    select_batch_columns,
    key_columns,
    select_keyed_texts,
    map_texts,
)
from shelfrank.llm.sharing import filter_shared_key_rows
from shelfrank.llm.shingles import ShingleSets, compute_band_keys
from shelfrank.llm.words import to_list_array
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.sources.scratch import materialize, temporary_checkpoints

MEMBER_COLUMNS = [*KEY_COLUMNS, "n_shingles"]
TEXT_KEY = ["doc_id", "variant"]  # unlike KEY, it matches no row with a null id
DOCUMENTS_PER_BLOCK = 500  # however short they are, a block is planned for no more


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are linked, and how such pairs are sought.

    A band holds both extremes of its permutations. With the defaults, a pair right at the threshold shares no
    band with a probability of (1 - 0.75**4)**40, which is 1 in 4 million.
    """

    shingle_words: int = 5
    percent: int = 75  # the least Jaccard similarity of a link
    n_bands: int = 40
    band_permutations: int = 2
    block_shingles: int = 250_000  # a tile compares two blocks of this size
    seed: int = SEED

    def links(
        self, common: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Whether 100 times the intersection reaches ``percent`` times the union. Works on columns too."""
        return common * (100.0 + self.percent) >= self.percent * (size + other_size)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id`` (the smallest id that links lead to) and ``kept``.

    Every link is confirmed on the full shingle sets of whole texts. A null, empty or blank text is linked with
    nothing. So is a row with a null id, which has a null component and is kept. Rows that share an id are one
    document with the links of all its texts, and each is returned. Other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = select_keyed_texts(documents)
    with temporary_checkpoints():
        sketches = materialize(_compute_sketches(texts, similarity))
        roots = _find_component_roots(
            sketches,
            lambda wanted: lookup_join(
                texts.drop("doc_id"), wanted, KEY_COLUMNS, "left_semi"
            ),
            similarity,
        )
        judged = salted_join(
            sketches.select("doc_id", "n_shingles", "id"),
            roots.toDF("id", "root"),
            ["id"],
            "left",
        )
        component = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        verdict = component.alias("component_id"), component.eqNullSafe(
            col("doc_id")
        ).alias("kept")
        return materialize(judged.select("doc_id", "n_shingles", *verdict), keep=True)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row of each group of linked texts, with all its columns, and all rows with a null id.

    Links are those of ``find_near_duplicates``, but a shared id connects nothing: its rows are in one group only
    if their texts are equal or links lead from one to the other. Of several rows with a group's smallest id, one
    with the greatest text stays.
    """
    special = _find_duplicate_texts(select_keyed_texts(documents), similarity)
    rows = documents.select(
        col("doc_id").cast("bigint"), *key_columns(), struct("*").alias("row")
    )
    staying = lookup_join(
        rows, special.select(*TEXT_KEY), TEXT_KEY, "left_anti"
    ).select("row")
    tied = special.filter("is_first").select(*TEXT_KEY, "component")
    if not tied.isEmpty():
        greatest = max_by("row", struct("row.text")).alias("row")
        staying = staying.union(
            lookup_join(rows, tied, TEXT_KEY)
            .groupBy("component")
            .agg(greatest)
            .select("row")
        )
    return staying.select("row.*")


@temporary_checkpoints()
def _find_duplicate_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The texts that are not the only row with their ``component``'s smallest id. One with that id ``is_first``."""
    # Each row is linked under a number of its own, so that the texts of one id stay apart.
    sketches = materialize(
        _compute_sketches(texts, similarity).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    numbers = sketches.filter("doc_id IS NOT NULL").select("doc_id", *KEY_COLUMNS)

    def texts_for(wanted: DataFrame) -> DataFrame:
        named = materialize(numbers.join(wanted, KEY_COLUMNS, "left_semi"))
        return lookup_join(texts.drop("id"), named, TEXT_KEY).select(
            *KEY_COLUMNS, "text"
        )

    placed = numbers.join(
        _find_component_roots(sketches, texts_for, similarity).toDF("id", "root"),
        "id",
        "left",
    )
    component = F.min(coalesce("root", "id")).alias("component")
    by_text = materialize(
        placed.groupBy(*TEXT_KEY).agg(component, count("*").alias("n_rows"))
    )
    by_id = by_text.groupBy("component", "doc_id").agg(F.sum("n_rows").alias("n_rows"))
    first = F.min(struct("doc_id", "n_rows")).alias("first")
    groups = materialize(
        by_id.groupBy("component")
        .agg(first, F.sum("n_rows").alias("size"))
        .filter("size > 1")
    )
    judged = salted_join(by_text, groups, ["component"]).withColumn(
        "is_first", expr("doc_id = first.doc_id")
    )
    special = judged.filter("NOT is_first OR first.n_rows > 1")
    return materialize(special.select(*TEXT_KEY, "component", "is_first"), keep=True)


def _find_component_roots(
    sketches: DataFrame,
    texts_for: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Each ``id`` that links lead to a smaller one, with the smallest. ``texts_for`` adds texts to a table of keys."""
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(struct(*MEMBER_COLUMNS, "buckets")).alias("first")
    by_set = linkable.groupBy("digest").agg(first, count("*").alias("n_copies"))
    distinct = materialize(by_set.select("digest", "n_copies", "first.*"))
    copied = distinct.filter("n_copies > 1").select("digest", col("id").alias("root"))
    copies = lookup_join(
        linkable.select("digest", col("id").alias("node")), copied, ["digest"]
    )

    members = materialize(_find_bucket_members(distinct))
    wanted = materialize(members.select(*KEY_COLUMNS).distinct())
    candidates = materialize(texts_for(wanted).dropDuplicates(KEY_COLUMNS))
    groups = connected_components(
        _find_edges_to_centres(members, candidates, similarity)
    )
    hopeful = materialize(
        _recentre_on_smallest(
            _filter_cross_component_candidates(members, groups, candidates, similarity),
            similarity,
        )
    )
    apart = hopeful.filter("component != centre.component")
    groups = connected_components(
        groups.union(_find_edges_to_centres(apart, candidates, similarity))
    )
    unsettled = materialize(_with_components(hopeful, groups))
    links = [
        copies.filter("node != root"),
        groups,
        _find_edges_by_tile(unsettled, candidates, similarity),
    ]
    return connected_components(union_all(links))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets(batch["text"], similarity.shingle_words)
        signatures = sets.signatures(
            similarity.n_bands * similarity.band_permutations, similarity.seed
        )
        keys = compute_band_keys(signatures, similarity.n_bands)
        return select_batch_columns(batch, ["doc_id", *KEY_COLUMNS]) | {
            "n_shingles": sets.sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_list_array(
                np.arange(len(keys) + 1) * similarity.n_bands, keys.ravel()
            ),
        }

    columns = "doc_id bigint, id bigint, variant bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_texts(texts, sketch, columns)


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """The members of buckets with several, each with its ``centre``: the member that meets the most others."""
    members = filter_shared_key_rows(
        sketches.select(*MEMBER_COLUMNS, explode("buckets").alias("bucket")),
        "bucket",
        "id",
    )
    met = F.sum("holders").over(Window.partitionBy(*KEY_COLUMNS))
    ranked = materialize(
        members.select("bucket", "holders", *MEMBER_COLUMNS, met.alias("met"))
    )
    centres = ranked.groupBy("bucket").agg(
        min_by(struct(*MEMBER_COLUMNS), struct(-col("met"), *KEY_COLUMNS)).alias(
            "centre"
        )
    )
    return salted_join(ranked.drop("met"), materialize(centres), ["bucket"])


def _find_edges_to_centres(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def confirm(batch: pa.RecordBatch) -> dict:
        own, other = (
            ShingleSets(batch[name], similarity.shingle_words)
            for name in ("text", "root_text")
        )
        common = np.array(
            [np.intersect1d(*pair, assume_unique=True).size for pair in zip(own, other)]
        )
        linked = np.flatnonzero(similarity.links(common, own.sizes, other.sizes))
        return {"node": batch["id"].take(linked), "root": batch["root"].take(linked)}

    sizes = col("n_shingles"), col("centre.n_shingles")
    possible = members.filter(
        (col("id") != col("centre.id")) & similarity.links(least(*sizes), *sizes)
    )
    root_key = ["root", "root_variant"]
    pairs = (
        possible.select(*KEY_COLUMNS, "centre.id", "centre.variant")
        .toDF(*KEY_COLUMNS, *root_key)
        .distinct()
    )
    with_text = materialize(pairs).join(texts, KEY_COLUMNS)
    return map_texts(
        salted_join(with_text, texts.toDF(*root_key, "root_text"), root_key),
        confirm,
        EDGE_SCHEMA,
    )


def _with_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    placed = members.join(groups.toDF("id", "root"), "id", "left")
    return placed.select(
        "bucket", *MEMBER_COLUMNS, coalesce("root", "id").alias("component")
    )


def _filter_cross_component_candidates(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """The members of mixed buckets with enough shingles, ``n_foreign``, that occur outside their ``component``."""

    def each_shingle(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets(batch["text"], similarity.shingle_words)
        return select_batch_columns(batch, [*KEY_COLUMNS, "component"], sets.owners) | {
            "shingle": sets.hashes.view(np.int64)
        }

    # In a bucket of two, the comparison with the centre was the only one to make.
    placed = materialize(_with_components(members.filter("holders > 2"), groups))
    buckets = placed.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    mixed = materialize(
        salted_join(
            placed, materialize(buckets.filter("is_mixed")), ["bucket"], "left_semi"
        )
    )
    holders = materialize(
        mixed.select(*KEY_COLUMNS, "component").distinct().join(texts, KEY_COLUMNS)
    )
    shingles = map_texts(
        holders,
        each_shingle,
        "id bigint, variant bigint, component bigint, shingle bigint",
    )
    foreign = (
        filter_shared_key_rows(shingles, "shingle", "component")
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("n_foreign"))
    )
    could_link = 100 * col("n_foreign") >= similarity.percent * col("n_shingles")
    return materialize(mixed.join(foreign, KEY_COLUMNS).filter(could_link))


def _recentre_on_smallest(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The members that could link to a set as small as their bucket's smallest, which becomes their ``centre``.

    A larger partner takes more common shingles, so the others have no link left to find in that bucket.
    """
    smallest = F.min(struct("n_shingles", *KEY_COLUMNS, "component")).alias("centre")
    centred = salted_join(
        members, materialize(members.groupBy("bucket").agg(smallest)), ["bucket"]
    )
    return centred.filter(
        similarity.links(col("n_foreign"), col("n_shingles"), col("centre.n_shingles"))
    )


def _find_edges_by_tile(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links between the components of each bucket. A tile returns fewer links than it has members."""

    def connect(tile: pa.Table) -> pa.Table:
        low, high = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        own = ShingleSets(low["text"], similarity.shingle_words)
        other = (
            own
            if len(low) == len(high) == len(tile)
            else ShingleSets(high["text"], similarity.shingle_words)
        )
        left, right = np.nonzero(
            similarity.links(own.overlaps(other), own.sizes[:, None], other.sizes)
        )
        return stars(
            low["component"].to_numpy()[left], high["component"].to_numpy()[right]
        )

    planned = salted_join(
        members,
        materialize(_plan_blocks(members, similarity.block_shingles)),
        ["bucket"],
    )
    is_stray = col("component") != col("main")
    strays = col("stray_blocks")
    mains = col("main_blocks")
    draw = xxhash64(*KEY_COLUMNS)
    block = when(is_stray, pmod(draw, strays)).otherwise(strays + pmod(draw, mains))
    partners = sequence(lit(0), when(is_stray, strays + mains).otherwise(strays) - 1)
    visits = planned.join(texts, KEY_COLUMNS).select(
        "bucket",
        "component",
        "text",
        block.alias("block"),
        explode(partners).alias("partner"),
    )
    tiles = visits.withColumns(
        {"low": least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(connect, EDGE_SCHEMA)


def _plan_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Each bucket's largest component, and the blocks that it and the others fill. Equal buckets count once."""
    load = F.greatest("n_shingles", lit(block_shingles // DOCUMENTS_PER_BLOCK))
    components = members.groupBy("bucket", "component").agg(
        F.sum(load).alias("load"), bit_xor(xxhash64(*KEY_COLUMNS)).alias("roster")
    )
    buckets = components.groupBy("bucket").agg(
        max_by("component", struct("load", "component")).alias("main"),
        ceil(F.max("load") / block_shingles).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_shingles).alias("stray_blocks"),
        bit_xor("roster").alias("roster"),
    )
    return (
        buckets.filter("stray_blocks > 0")
        .dropDuplicates(["main", "roster"])
        .drop("roster")
    )
