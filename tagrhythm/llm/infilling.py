"""Fill-in-the-middle (FIM) transformation: split a text at two points and move the middle to the end.

Split points are sampled in units such as code points or lines. A ``BoundarySet`` of unit start offsets converts
them to byte offsets, so texts never need to be decoded or indexed unit by unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from tagrhythm.llm.arrays import is_utf8_start_byte, utf8_bytes, slice_in_block
from tagrhythm.llm.corpus import (
    ColumnBatch,
    unnest_row,
    nest_row,
    apply_text_udf,
    valid_utf8_text,
)
from tagrhythm.llm.roaring import CONTAINER_SPAN, BoundarySet

PLAIN = "plain"
# Order of the parts in each FIM format.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
UNITS = ("code_point", "word", "line")

_SPACES = list(b" \t\n\v\f\r")
_DRAW_DIGITS = 8
_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and formatting texts for fill-in-the-middle training.

    Attributes:
        seed: Combined with the document ID to determine the split points and format. Use a new seed per epoch.
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use the suffix-prefix-middle format.
        unit: Split granularity: ``code_point``, ``word`` (including trailing ASCII whitespace) or ``line``.
        prefix, suffix, middle: The marker inserted before each part.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    unit: str = "code_point"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"unit must be in {UNITS}, not {self.unit!r}")
        markers = self.markers.values()
        has_nested_marker = any(a in b for a, b in permutations(markers, 2))
        if has_nested_marker or any(
            a.endswith(b[:n])
            for a, b in product(markers, repeat=2)
            for n in range(1, len(b))
        ):
            raise ValueError(
                "markers that can overlap could not be told from the text beside them"
            )

    @property
    def markers(self) -> dict[str, str]:
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from the ``output`` of ``fill_in_middle``."""
        text = output
        for name, layout in LAYOUTS.items():
            parts = {
                part: substring_index(output, self.markers[part], -1) for part in layout
            }
            for part, next_part in zip(layout, layout[1:]):
                parts[part] = substring_index(parts[part], self.markers[next_part], 1)
            text = when(
                form == name, concat(parts["prefix"], parts["middle"], parts["suffix"])
            ).otherwise(text)
        return text


def unit_boundaries(data: np.ndarray, bounds: np.ndarray, unit: str) -> BoundarySet:
    """Return the byte offsets at which units start in the UTF-8 ``data``, together with the text ``bounds``."""

    def iter_masks() -> Iterator[np.ndarray]:
        for start in range(0, len(data) + 1, CONTAINER_SPAN):
            span = slice(start, start + CONTAINER_SPAN)
            mask = np.zeros(CONTAINER_SPAN, bool)
            block = data[span]
            if unit == "code_point":
                mask[: len(block)] = is_utf8_start_byte(block)
            elif len(block):
                prev_bytes = np.append(data[start - 1], block[:-1])
                is_word_start = np.isin(prev_bytes, _SPACES) & ~np.isin(block, _SPACES)
                mask[: len(block)] = (
                    is_word_start if unit == "word" else prev_bytes == ord("\n")
                )
            mask[bounds[slice_in_block(bounds, span)] - start] = True
            yield mask

    return BoundarySet(iter_masks())


def _find_cuts(chunk: pa.RecordBatch, unit: str) -> ColumnBatch:
    """Return each text's unit count and the start and end byte offsets of its middle part."""
    data, bounds = utf8_bytes(chunk["text"])
    boundaries = unit_boundaries(data, bounds, unit)
    ranks = boundaries.rank(bounds)
    n_units = np.diff(ranks)
    split_points = np.sort(
        [chunk[name].to_numpy() % (n_units + 1) for name in ("one_cut", "other_cut")],
        axis=0,
    )
    starts, ends = (
        boundaries.select((ranks[:-1] + split_points).ravel()).reshape(2, -1)
        - bounds[:-1]
    )
    return {"n_units": n_units, "start": starts, "end": ends}


def _seeded_draws(seed: int) -> dict[str, Column]:
    """Derive four pseudorandom 32-bit values from the SHA-256 of ``<seed>:<doc_id>``, reproducible on any system."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    names = ("one_cut", "other_cut", "form_lot", "order_lot")
    hex_groups = (
        substring(digest, i * _DRAW_DIGITS + 1, _DRAW_DIGITS) for i in range(len(names))
    )
    return {
        name: conv(group, 16, 10).cast("long") for name, group in zip(names, hex_groups)
    }


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Format each text for fill-in-the-middle training. Requires no shuffle. Adds these columns:

    - ``n_units``: the length of the text in units;
    - ``form``: ``psm`` (prefix-suffix-middle), ``spm`` (suffix-prefix-middle) or ``plain`` (unchanged);
    - ``prefix_chars`` and ``middle_chars``: the lengths of those parts in code points, or null for plain texts;
    - ``output``: the parts, each preceded by its marker. ``InfillingConfig.restore`` recovers the exact text.

    Null and empty texts produce an empty plain output, and texts that contain a marker stay plain. Equal split
    points give an empty middle. Rows with the same ID use the same random values, as do all rows with a null ID.
    Each text must fit in a single task, and finding its split points needs under a third of its size in extra memory.
    """
    draws = (draw.alias(name) for name, draw in _seeded_draws(config.seed).items())
    text, unit = col("text"), config.unit
    fields = "n_units long, start int, end int"
    cuts = apply_text_udf(
        lambda chunk: _find_cuts(chunk, unit),
        fields,
        "text",
        "one_cut",
        "other_cut",
        chunk_bytes=_CHUNK_BYTES,
    )
    should_skip = greatest(text == "", *map(text.contains, config.markers.values()))
    form = (
        when(should_skip | (col("form_lot") % 100 >= config.percent), PLAIN)
        .when(col("order_lot") % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    start = col("cuts.start")
    end = col("cuts.end")
    spans = {
        "prefix": (lit(0), start),
        "middle": (start, end),
        "suffix": (end, octet_length(text)),
    }
    parts = {
        name: substring(text.cast("binary"), a + 1, b - a).cast("string")
        for name, (a, b) in spans.items()
    }
    split_docs = (
        nest_row(docs, valid_utf8_text().alias("text"), *draws)
        .withColumns({"cuts": cuts, "form": form})
        .withColumns(parts)
    )

    output = text
    for name, layout in LAYOUTS.items():
        formatted = concat(
            *(concat(lit(config.markers[part]), part) for part in layout)
        )
        output = when(col("form") == name, formatted).otherwise(output)
    lengths = {
        f"{part}_chars": when(col("form") != PLAIN, length(part).cast("long"))
        for part in ("prefix", "middle")
    }
    return unnest_row(
        split_docs,
        {
            "n_units": col("cuts.n_units"),
            "form": col("form"),
            **lengths,
            "output": output,
        },
    )
