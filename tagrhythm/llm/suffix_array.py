"""Distributed suffix array construction over many sequences, using DC3 (difference cover modulo 3).

This is the algorithm of Kärkkäinen and Sanders (2003), with each of its sorts done by Spark:

1. Sort the symbol triples that start at positions 1 and 2 modulo 3, and label each with its dense rank.
2. If labels repeat, recursively sort the suffixes of the label sequences. This ranks the sample suffixes.
3. Merge in the non-sample suffixes, each of which is one or two symbols followed by a sample suffix.

A row keeps its ``sequence`` and ``position`` at every recursion level. Only the stride between neighbours triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lead, lit, when

from tagrhythm.llm.steps import GlobalRanking, stored

POSITION_COLUMNS = ("sequence", "position")

# Pads positions past the end of a sequence, and sorts before every symbol and rank.
_END_SENTINEL = -1


def _strided_lead(col_name: str, offset: int, stride: int) -> Column:
    window = Window.partitionBy("sequence", col("position") % stride).orderBy(
        "position"
    )
    return lead(col_name, offset, _END_SENTINEL).over(window)


def _phase(stride: int) -> Column:
    return floor(col("position") / stride) % 3


def _rank_sample(symbols: DataFrame, stride: int, depth: int) -> DataFrame:
    lead_cols = [
        _strided_lead("symbol", offset, stride).alias(f"symbol_{offset}")
        for offset in (1, 2)
    ]
    triples = symbols.select(*POSITION_COLUMNS, "symbol", *lead_cols).where(
        _phase(stride) != 0
    )
    ranks = GlobalRanking(triples, ["symbol", "symbol_1", "symbol_2"])
    if ranks.n_keys == ranks.n_rows or 3 * stride >= depth:
        return ranks.rows.select(*POSITION_COLUMNS, col("rows_before").alias("rank"))
    return _rank_suffixes(
        ranks.rows.select(*POSITION_COLUMNS, col("keys_before").alias("symbol")),
        3 * stride,
        depth,
    )


def _rank_suffixes(symbols: DataFrame, stride: int, depth: int) -> DataFrame:
    """Return partial ranks: summing ``rank`` by ``POSITION_COLUMNS`` gives the number of smaller suffixes.

    A non-sample suffix is compared with phase 1 by one symbol and a rank, and with phase 2 by two symbols
    and a rank. It is therefore merged into two sorted lists and gets a partial rank from each.
    """
    combined = symbols.unionByName(
        _rank_sample(symbols, stride, depth), allowMissingColumns=True
    )
    by_position = combined.repartition("sequence").groupBy(*POSITION_COLUMNS)
    ranked = by_position.agg(
        F.max("symbol").alias("symbol"), F.sum("rank").alias("rank")
    )
    suffixes = ranked.select(
        "*",
        _phase(stride).alias("phase"),
        _strided_lead("symbol", 1, stride).alias("symbol_1"),
        *(
            _strided_lead("rank", offset, stride).alias(f"rank_{offset}")
            for offset in (1, 2)
        ),
    )
    is_nonsample = col("phase") == 0
    in_first_list = col("list") == 1
    list_ids = when(is_nonsample, array(lit(1), lit(2))).otherwise(array("phase"))
    entries = suffixes.withColumn("list", explode(list_ids)).select(
        *POSITION_COLUMNS,
        "list",
        "symbol",
        when(in_first_list, _END_SENTINEL).otherwise(col("symbol_1")).alias("second"),
        when(in_first_list, col("rank_1")).otherwise(col("rank_2")).alias("rest"),
        "rank",
        in_first_list.alias("in_first"),
        is_nonsample.alias("marked"),
    )
    merged = GlobalRanking(entries, ["list", "symbol", "second", "rest"])

    # Row numbers in the second list continue from the first, which also contains each non-sample suffix once.
    n_nonsample = merged.n_marked // 2
    n_phase_1 = symbols.where(_phase(stride) == 1).count()
    nonsample_before = col("marked_before") - when(col("in_first"), 0).otherwise(
        n_nonsample
    )
    partial_rank = (
        when(~col("marked"), col("rank") + nonsample_before)
        .when(col("in_first"), col("rows_before"))
        .otherwise(col("rows_before") - col("marked_before") - n_phase_1)
    )
    return merged.rows.select(*POSITION_COLUMNS, partial_rank.alias("rank"))


@stored
def suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the zero-based, contiguous ``rank`` of the suffix at each ``sequence`` and ``position``.

    Args:
        symbols: Rows with ``sequence``, ``position`` (zero-based, contiguous) and a ``symbol`` of any sortable type.
        depth: The prefix length to compare, which lets the recursion stop early. Suffixes sharing this prefix get
            adjacent ranks in arbitrary order. Pass the length of the longest sequence for a full sort.
    """
    alphabet = GlobalRanking(symbols.select(*POSITION_COLUMNS, "symbol"), ["symbol"])
    partials = _rank_suffixes(
        alphabet.rows.select(*POSITION_COLUMNS, col("keys_before").alias("symbol")),
        1,
        depth,
    )
    ranking = GlobalRanking(
        partials.groupBy(*POSITION_COLUMNS).agg(F.sum("rank").alias("rank")), ["rank"]
    )
    return ranking.rows.select(*POSITION_COLUMNS, col("rows_before").alias("rank"))
