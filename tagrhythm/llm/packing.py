"""Bin-pack tokenized documents into training sequences with a distributed island-model genetic algorithm.

Chunks are sorted by length and assigned round-robin to *shards* of bounded size, so every shard has the same
length distribution. Several *islands* evolve packings for each shard. Between epochs, a shuffle migrates each
island's best packing to the next island in a ring. The search only uses lengths; token ids stay in storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tagrhythm.llm.arrays import lengths_to_offsets
from tagrhythm.llm.corpus import ColumnBatch, map_batches
from tagrhythm.llm.genetic import Island
from tagrhythm.llm.steps import GlobalRanking, n_partitions, store, stored
from tagrhythm.llm.tokens import tokenize_and_chunk

MAX_TOKENS = 2048


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The result is never worse than best-fit decreasing within each shard.

    Attributes:
        shard_items: Maximum number of items per shard. Each shard is a separate bin-packing problem.
        n_islands: Number of islands (populations) per shard.
        population: Number of candidate packings per island.
        n_epochs: Number of evolution epochs. Elites migrate between epochs.
        n_births: Number of crossovers per island per epoch.
        seed: Random seed that makes runs and task retries reproducible.
    """

    shard_items: int = 4096
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    n_births: int = 40
    seed: int = 0


def _run_epoch(
    islands_df: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island and return one row per surviving ``packing``, plus an elite copy for the next island."""

    def evolve_islands(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard_id = row["shard"].as_py()
            island_id = row["island"].as_py()
            lengths = row["lengths"].values.to_numpy()
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([evolution.seed, shard_id, island_id, epoch]),
            )
            parents = [
                packing.values.to_numpy() for packing in row["packings"]
            ] or island.founders(evolution.population)
            survivors = island.evolve(parents, evolution.population, evolution.n_births)
            packings = [*survivors, survivors[0]]
            yield {
                "shard": [shard_id] * len(packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % evolution.n_islands],
                "lengths": [lengths] + [None] * len(survivors),
                "cost": [island.cost(packing) for packing in packings],
                "packing": packings,
            }

    schema = "shard long, island int, lengths array<int>, cost array<long>, packing array<int>"
    return map_batches(islands_df, evolve_islands, schema)


def _pack_shards(
    items: DataFrame, capacity: int, evolution: EvolutionConfig, first_shard: int
) -> tuple[DataFrame, int]:
    """Return item placements and the shard count. ``is_leftover`` flags items in each shard's least-filled sequence."""

    def assign_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            packing = row["packing"].values.to_numpy()
            members = row["members"].values
            order = np.argsort(packing, kind="stable")
            bins = packing[order]
            lengths = members.field("length").to_numpy()[order]
            bin_loads = np.bincount(bins, lengths)
            yield {
                "item": members.field("item").take(order),
                "length": lengths,
                "tie": members.field("tie").take(order),
                "sequence_id": row["shard"].as_py() * evolution.shard_items
                + bins.astype(np.int64),
                "offset": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(bin_loads)[bins],
                "is_leftover": bins == bin_loads.argmin(),
            }

    ranking = GlobalRanking(
        items.withColumns({"room": -col("length"), "order": col("tie")}),
        ["room", "order"],
    )
    n_shards = max(-(-ranking.n_rows // evolution.shard_items), 1)
    by_shard = ranking.rows.groupBy(
        (first_shard + col("rows_before") % n_shards).alias("shard")
    )
    members = sort_array(collect_list(struct("rows_before", "item", "length", "tie")))
    shards_df = store(by_shard.agg(members.alias("members")), "shards")

    # Island rows are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    def repartition_by_island(df: DataFrame) -> DataFrame:
        return df.repartition(
            min(n_partitions(items), n_shards * evolution.n_islands), "shard", "island"
        )

    island_ids = explode(sequence(lit(0), lit(evolution.n_islands - 1))).alias("island")
    islands_df = repartition_by_island(
        shards_df.select("shard", island_ids, col("members.length").alias("lengths"))
    )
    packings_df = _run_epoch(
        islands_df.withColumn("packings", array().cast("array<array<int>>")),
        capacity,
        evolution,
        0,
    )
    for epoch in range(1, evolution.n_epochs):
        population = sort_array(collect_list("packing")).alias("packings")
        aggs = [first("lengths", ignorenulls=True).alias("lengths"), population]
        packings_df = _run_epoch(
            repartition_by_island(packings_df).groupBy("shard", "island").agg(*aggs),
            capacity,
            evolution,
            epoch,
        )
    best_df = packings_df.groupBy("shard").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )
    schema = "item long, length int, tie long, sequence_id long, offset long, is_leftover boolean"
    return (
        store(
            map_batches(best_df.join(shards_df, "shard"), assign_placements, schema),
            "placed",
        ),
        n_shards,
    )


@stored
def pack_items(
    items: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each ``item`` a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit ``capacity``.

    ``items`` must be materialized and contain a unique long ``item``, a ``length`` from 1 to ``capacity``, and a long
    ``tie`` that breaks ties on length. Items from each shard's least-filled sequence are repacked in a second pass.
    """
    items = items.select("item", col("length").cast("int"), "tie")
    packed_df, n_shards = _pack_shards(items, capacity, evolution, 0)
    if n_shards > 1:
        repacked_df, _ = _pack_shards(
            packed_df.where("is_leftover").select(items.columns),
            capacity,
            evolution,
            n_shards,
        )
        if repacked_df.where(col("offset") == 0).count() < n_shards:
            packed_df = packed_df.where(~col("is_leftover")).unionByName(repacked_df)
    return packed_df.select("item", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = 0,
    with_ids: bool = True,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Return the rows of ``tokenize_and_chunk`` with each chunk's ``sequence_id`` and ``offset`` in that sequence.

    Only documents over ``max_tokens`` are split. Null or empty text becomes the single token ``eos_token_id``.
    Duplicate rows and rows with a null id are packed as usual. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_file, max_tokens, eos_token_id, with_ids
    )
    chunks_df = store(
        chunks_df.withColumn("item", monotonically_increasing_id()), "pieces"
    )
    items = chunks_df.withColumn("tie", xxhash64("doc_id", "piece", "ids_crc32"))
    return chunks_df.join(pack_items(items, max_tokens, evolution), "item").drop("item")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    columns = {
        "ids": flatten(chunks["ids"]),
        "doc_ids": chunks["doc_id"],
        "offsets": chunks["offset"],
    }
    return packed_df.groupBy("sequence_id").agg(
        *(column.alias(name) for name, column in columns.items())
    )
