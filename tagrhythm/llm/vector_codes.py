"""Compress vectors to a few bytes with product quantisation, using integer arithmetic throughout.

Each vector is scaled to integers and split into subvectors, and each subvector is replaced by the index of its
nearest centroid in that subspace's codebook. The codebooks are trained on all vectors with Lloyd's algorithm
(k-means). Each iteration is one scan: tasks search a ``Gnat`` index of the centroids, and only per-centroid partial
sums are shuffled. Integer sums are order-independent, so the codes are deterministic across clusters and retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, asc_nulls_last, col, forall, size

from tagrhythm.llm.arrays import from_lists, to_lists
from tagrhythm.llm.corpus import ColumnBatch, nest_row, map_batches, unnest_with_fields
from tagrhythm.llm.gnat import Gnat, to_exact_integers
from tagrhythm.sources.files import SharedPath

# Arbitrary-precision sums are shuffled as digits of this many bits, so summing two billion tasks cannot overflow.
_DIGIT_BITS = 32
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation parameters.

    Attributes:
        n_parts: Number of subvectors, which is also the code length in bytes.
        n_entries: Number of centroids per codebook, at most 256.
        n_rounds: Number of k-means iterations.
        scale: Scaling factor. A component ``x`` becomes the integer ``floor(scale * x)``.
        column: Name of the vector column.
    """

    n_parts: int = 4
    n_entries: int = 256
    n_rounds: int = 4
    scale: int = 1024
    column: str = "embedding"

    def __post_init__(self) -> None:
        if not 1 <= self.n_entries <= 256 or self.n_parts < 1:
            raise ValueError(
                "a code needs at least one part, and from 1 to 256 entries for each"
            )

    @property
    def vector(self) -> Column:
        return col(self.column).cast("array<double>")

    def usable(self, vectors: DataFrame) -> DataFrame:
        """Filter to rows whose vector is non-null and has only finite components."""
        return vectors.where(
            forall(self.vector, lambda x: F.abs(x * self.scale) < np.inf)
        )

    def parts(self, vectors: pa.ListArray, sub_dim: int) -> np.ndarray:
        """Split vectors into integer-valued doubles indexed ``[subspace, row, component]``, zero-padding short ones."""
        (values, offsets), dim = from_lists(vectors), self.n_parts * sub_dim
        if np.diff(offsets).max(initial=0) > dim:
            raise ValueError(
                f"the codebooks were learned for vectors of at most {dim} components"
            )
        padded = np.zeros((len(vectors), dim))
        padded[np.arange(dim) < np.diff(offsets)[:, None]] = np.floor(
            values * self.scale
        )
        return padded.reshape(len(vectors), self.n_parts, sub_dim).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, indexed as ``entries[subspace, centroid]``. Their size is independent of the vector count."""

    quantisation: QuantisationConfig
    entries: np.ndarray

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are comparable if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory so other applications can encode and decode with them."""
        # Store components as strings because they can overflow every Parquet numeric type.
        components = pa.array(
            [list(map(str, self.entries.ravel().tolist()))], pa.list_(pa.string())
        )
        metadata = {
            "quantisation": asdict(self.quantisation),
            "shape": self.entries.shape,
            "digest": self.digest(),
        }
        table = pa.Table.from_pylist([metadata]).append_column("components", components)
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by ``save``. Raise ``ValueError`` if they don't match the stored digest."""
        saved = spark.read.parquet(path).first()
        centroids = np.array(list(map(int, saved.components)), object).reshape(
            saved.shape
        )
        codebooks = cls(
            QuantisationConfig(**saved.quantisation.asDict()),
            to_exact_integers(centroids),
        )
        if codebooks.digest() != saved.digest:
            raise ValueError(f"the codebooks in {path} are damaged")
        return codebooks

    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries if len(codebook)]

    def _parts(self, vectors: pa.ListArray) -> np.ndarray:
        return self.quantisation.parts(vectors, self.entries.shape[2])

    def _task_sums(
        self, batches: Iterator[pa.RecordBatch], trees: list[Gnat]
    ) -> Iterator[ColumnBatch]:
        """Yield the component sums and count of each centroid's assigned subvectors, one digit position at a time."""
        n_subspaces, n_centroids, sub_dim = self.entries.shape
        totals = np.zeros((n_subspaces, n_centroids, sub_dim + 1), object)
        for batch in batches:
            for total, tree, subvectors in zip(
                totals, trees, self._parts(batch["vector"])
            ):
                with_counts = to_exact_integers(
                    np.column_stack([subvectors, np.ones(len(subvectors))])
                )
                sums = np.zeros(total.shape, with_counts.dtype)
                np.add.at(sums, tree.nearest(subvectors)[0], with_counts)
                total += sums.astype(object)
        totals = totals.reshape(-1, sub_dim + 1)
        signs, remaining = np.sign(totals), np.abs(totals)
        for position in count():
            if not len(centroid_ids := np.flatnonzero((remaining != 0).any(axis=1))):
                return
            digits = (
                signs[centroid_ids] * (remaining[centroid_ids] % 2**_DIGIT_BITS)
            ).astype(np.int64)
            digit_lists = to_lists(
                digits.ravel(), np.arange(len(centroid_ids) + 1) * (sub_dim + 1)
            )
            yield {
                "cell": centroid_ids,
                "place": np.full(len(centroid_ids), position),
                "digits": digit_lists,
            }
            remaining = remaining >> _DIGIT_BITS

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Update each centroid to the floored mean of its assigned subvectors. Empty clusters keep their centroid."""
        trees, (n_subspaces, n_centroids, sub_dim) = self._trees(), self.entries.shape
        valid_df = self.quantisation.usable(vectors).select(
            self.quantisation.vector.alias("vector")
        )
        partial_sums = map_batches(
            valid_df,
            lambda batches: self._task_sums(batches, trees),
            "cell long, place long, digits array<long>",
        )
        digit_sums = array(*(F.sum(col("digits")[i]) for i in range(sub_dim + 1)))
        totals = np.zeros((n_subspaces * n_centroids, sub_dim + 1), object)
        for centroid_id, position, digits in (
            partial_sums.groupBy("cell", "place").agg(digit_sums).collect()
        ):
            totals[centroid_id] += np.array(digits, object) << (position * _DIGIT_BITS)
        centroids = self.entries.reshape(-1, sub_dim).astype(object)
        non_empty = totals[:, -1] > 0
        centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        return replace(
            self, entries=to_exact_integers(centroids.reshape(self.entries.shape))
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add a ``code`` (one byte per subvector) and its quantisation ``error`` to each valid row.

        Rows whose vector is null, or has a null or non-finite component, are dropped. Ties resolve to the first
        centroid, and duplicate rows get the same code. The error is the sum of squared distances between the
        subvectors and their centroids on the integer scale, or null if it overflows 64 bits.
        """
        trees = self._trees()

        def encode_batch(batch: pa.Array) -> pa.Array:
            if not trees:
                raise ValueError("the codebooks were learned from no vectors")
            indices, sq_distances = zip(
                *(
                    tree.nearest(subvectors)
                    for tree, subvectors in zip(trees, self._parts(batch))
                )
            )
            codes = [
                code.tobytes() for code in np.column_stack(indices).astype(np.uint8)
            ]
            errors = [
                error if error <= _MAX_LONG else None
                for error in sum(sq_distances).tolist()
            ]
            return pa.StructArray.from_arrays(
                [pa.array(codes, pa.binary()), pa.array(errors, pa.int64())],
                field_names,
            )

        field_names = ["code", "error"]
        encoded = arrow_udf(
            encode_batch, "struct<code: binary, error: long>"
        ).asNondeterministic()("vector")
        valid_df = self.quantisation.usable(vectors)
        return unnest_with_fields(
            nest_row(valid_df, self.quantisation.vector.alias("vector")), encoded
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, on the original scale. A null code returns null."""
        n_subspaces, _, sub_dim = self.entries.shape
        centroids = self.entries.astype(float) / self.quantisation.scale

        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.fill_null(bytes(n_subspaces)).to_pylist()), np.uint8
            )
            values = centroids[
                np.arange(n_subspaces), indices.reshape(-1, n_subspaces)
            ].ravel()
            offsets = pa.array(
                np.arange(len(codes) + 1) * n_subspaces * sub_dim, pa.int32()
            )
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return arrow_udf(decode_batch, "array<double>")(code)


def fit_codebooks(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Train codebooks on all valid rows, initialising the centroids from the rows with the lowest ``vec_id``.

    Null ids sort last, and ties on id are broken by vector. With fewer rows than ``n_entries``, each codebook
    has one centroid per row, so empty input gives empty codebooks. Vectors of unequal length, including empty
    ones, are zero-padded to the smallest multiple of ``n_parts`` that fits them all.
    """
    valid_df = config.usable(vectors).select("vec_id", config.vector.alias("vector"))
    max_dim = valid_df.agg(F.max(size("vector"))).first()[0] or 1
    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(config.n_entries)
        .collect()
    )
    seed_vectors = pa.array([row.vector for row in seed_rows], pa.list_(pa.float64()))
    codebooks = Codebooks(
        config,
        to_exact_integers(config.parts(seed_vectors, -(-max_dim // config.n_parts))),
    )
    for _ in range(config.n_rounds if seed_rows else 0):
        codebooks = codebooks.refined(vectors)
    return codebooks


def load_or_fit_codebooks(
    vectors: DataFrame, path: str, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Load the codebooks at ``path``, or train them if missing, so that codes are comparable across batches.

    The first batch with a valid row trains and saves them. A later call with a different config raises ``ValueError``.
    """
    spark = vectors.sparkSession
    if SharedPath(spark, path).exists():
        codebooks = Codebooks.load(spark, path)
        if codebooks.quantisation != config:
            raise ValueError(
                f"the codebooks in {path} were learned for {codebooks.quantisation}"
            )
        return codebooks
    codebooks = fit_codebooks(vectors, config)
    if codebooks.entries.size:
        codebooks.save(spark, path)
    return codebooks
