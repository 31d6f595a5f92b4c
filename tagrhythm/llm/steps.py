"""Steps that several operators share: storing a result, joining on busy keys, and numbering sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tagrhythm.llm.corpus import ColumnBatch, map_batches
from tagrhythm.sources.scratch import create_scratch_folder, scratch_scope

# A join key gets one more salt for every so many rows, until it reaches every partition.
ROWS_PER_SALT = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def n_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write(rows: DataFrame, location: str) -> DataFrame:
    spark = rows.sparkSession
    # Nothing reads the shuffles behind a stored table again, so Spark may free them once it is written.
    setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.mode("append").parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, setting)
    return spark.read.schema(rows.schema).parquet(location)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder, where they outlive any executor, and read them back."""
    return _write(rows, create_scratch_folder(rows.sparkSession, label))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what a step returns, and remove the tables that it stored on the way."""

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        location = create_scratch_folder(rows.sparkSession, step.__name__.strip("_"))
        with scratch_scope():
            return _write(step(rows, *args, **options), location)

    return run


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``facts``, of which a few ``keys`` may hold a large share.

    The facts of a busy key are dealt to several tasks by ``spread_by``, and only its rows of ``table``
    are copied. At most as many keys are salted as there are partitions. That bounds what is broadcast,
    and any other key holds less than one partition's share.

    Args:
        counts: The ``keys`` with ``n``, their number of facts, where that is known already.
    """
    keys, limit = list(keys), n_partitions(facts)
    counts = (
        facts.groupBy(keys).agg(count("*").alias("n")) if counts is None else counts
    )
    busiest = (
        counts.where(col("n") > ROWS_PER_SALT)
        .select(*keys, "n")
        .orderBy(desc("n"))
        .limit(limit)
    )
    busy = busiest.select(
        *keys, least(ceil(col("n") / ROWS_PER_SALT), lit(limit)).alias("salts")
    ).toArrow()
    if not busy.num_rows:
        return facts.join(table, keys, how)
    salts = broadcast(facts.sparkSession.createDataFrame(busy))
    n_salts = coalesce("salts", lit(1))
    dealt = facts.join(salts, keys, "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), n_salts)
    )
    copies = table.join(salts, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        dealt.drop("salts")
        .join(copies.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that ascend by a column anew, so that rows with equal values of it are in the same one."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        values = batch[name].to_numpy()
        last_start = values.searchsorted(values[-1])
        if last_start or (held and held[0][name][0].as_py() != values[-1]):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def _rank_partition(
    batches: Iterator[pa.RecordBatch], carried: Sequence[str]
) -> Iterator[ColumnBatch]:
    """Number one sorted range. Only its first and last row keep their ``key``."""
    n_rows, n_keys, n_marked, last_key = 0, 0, 0, None
    for batch, following in pairwise(chain(filter(len, batches), [None])):
        keys = batch["key"]
        marked = batch["marked"].to_numpy(zero_copy_only=False)
        is_new = np.zeros(len(batch), bool)
        at_edge = np.zeros(len(batch), bool)
        is_new[0], at_edge[0] = keys[0].as_py() != last_key, n_rows == 0
        at_edge[-1] |= following is None
        for part in keys.flatten():
            is_new[1:] |= pc.not_equal(part[1:], part[:-1]).to_numpy(
                zero_copy_only=False
            )
        yield {name: batch[name] for name in carried} | {
            "range": np.full(len(batch), TaskContext.get().partitionId()),
            "key": keys.take(pa.array(np.arange(len(batch)), mask=~at_edge)),
            "marked": marked,
            "rows_before": n_rows + np.arange(len(batch)),
            "keys_before": n_keys + np.cumsum(is_new) - 1,
            "marked_before": n_marked + np.cumsum(marked) - marked,
        }
        n_rows = n_rows + len(batch)
        n_keys = n_keys + is_new.sum()
        n_marked = n_marked + marked.sum()
        last_key = keys[-1].as_py()


class GlobalRanking:
    """Rows sorted across the cluster, each with counts of what comes before it.

    Every task sorts and counts one range, and the two ends of each range give its offsets. Rows with
    equal keys may span many ranges, so a frequent key fills no task.

    Attributes:
        rows: The columns other than ``keys``, with ``rows_before``, ``keys_before`` (the distinct smaller
            keys) and ``marked_before`` (the earlier rows for which the column ``marked`` is true).
        n_rows, n_keys, n_marked: The totals of those three.
    """

    _COUNTS = ("rows_before", "keys_before", "marked_before")

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        """Sort by ``keys``, which must not be null, and among equal keys by the other columns."""
        carried = [name for name in rows.columns if name not in (*keys, "marked")]
        ordered = rows.repartitionByRange(*keys, *carried).sortWithinPartitions(
            *keys, *carried
        )
        marked = col("marked") if "marked" in rows.columns else lit(False)
        ordered = ordered.select(
            *carried, struct(*keys).alias("key"), marked.alias("marked")
        )
        fields = ordered.schema.toNullable().toDDL()
        fields += "".join(f", {name} long" for name in ("range", *self._COUNTS))
        counted = map_batches(
            ordered, lambda batches: _rank_partition(batches, carried), fields
        )
        edges = Observation()
        edge = when(
            col("key").isNotNull(), struct("range", *self._COUNTS, "marked", "key")
        )
        local = store(
            counted.observe(edges, collect_list(edge).alias("rows")), "numbered"
        )

        offsets = rows.sparkSession.createDataFrame(self._offsets(edges.get["rows"]))
        shifted = [
            (col(name) + col("offsets")[i]).alias(name)
            for i, name in enumerate(self._COUNTS)
        ]
        self.rows = local.join(broadcast(offsets), "range").select(
            *carried, "marked", *shifted
        )

    def _offsets(self, edges: list[Row]) -> pa.Table:
        self.n_rows = self.n_keys = self.n_marked = 0
        offsets, last_key = [], None
        for edge in sorted(edges):
            if edge.rows_before == 0:
                start = [
                    self.n_rows,
                    self.n_keys - (edge.key == last_key),
                    self.n_marked,
                ]
                offsets.append({"range": edge["range"], "offsets": start})
            self.n_rows, self.n_keys = (
                start[0] + edge.rows_before + 1,
                start[1] + edge.keys_before + 1,
            )
            self.n_marked, last_key = (
                start[2] + edge.marked_before + edge.marked,
                edge.key,
            )
        return pa.Table.from_pylist(
            offsets, pa.schema({"range": pa.int64(), "offsets": pa.list_(pa.int64())})
        )
