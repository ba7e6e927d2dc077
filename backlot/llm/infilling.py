"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with Arrow kernels and no shuffle.

Each batch of texts is split into lists of units (code points, words or lines) and flattened. A unit's position in its
text determines its role: prefix, middle or suffix. The units are then regrouped by role and concatenated. All steps are
vectorized, so no Python code runs per row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from backlot.llm.expressions import null_to_empty
from backlot.llm.rows import unwrap_rows
from backlot.llm.tasks import Batches, map_batches
from backlot.llm.words import sizes_to_offsets, split_batches_by_size
from backlot.operators.columns import project

PLAIN, PSM, SPM = "plain", "psm", "spm"
ROLES = ("prefix", "middle", "suffix")

# Maximum number of units flattened at a time, regardless of text length.
PORTION_UNITS = 1 << 16

_ROLE_ORDERS = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Whether a UTF-8 byte starts a unit, given the previous byte. A word or line includes the whitespace that ends it.
_UNIT_START_PREDICATES = {
    "code_point": lambda _, current: current & 0xC0 != 0x80,
    "word": lambda previous, current: _IS_SPACE[previous] & ~_IS_SPACE[current],
    "line": lambda previous, _: previous == ord("\n"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Fill-in-the-middle settings: the split unit, the sampling rates and the sentinel tokens.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle (SPM) order.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"the unit must be one of {', '.join(_UNIT_START_PREDICATES)}"
            )
        sentinels = self.marks.values()
        has_nested = any(a in b for a, b in permutations(sentinels, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(sentinels, repeat=2)
            for i in range(1, len(a))
        )
        if has_nested or has_overlap:
            raise ValueError("marks must not overlap, or a text could complete one")

    @property
    def marks(self) -> dict[str, str]:
        """Mapping from each role to the sentinel token that precedes it."""
        return dict(
            zip(
                ROLES,
                (self.prefix_mark, self.middle_mark, self.suffix_mark),
                strict=True,
            )
        )

    def draws(self, doc_id: Column) -> list[Column]:
        """Hash the seed and id into four values below 2**32: two for the split points and two to choose the form."""
        digest = sha2(
            concat(lit(f"{self.seed}:"), null_to_empty(doc_id.cast("string"))), 256
        )
        return [
            conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
        ]

    def form(self, text: Column, fim_draw: Column, spm_draw: Column) -> Column:
        """Choose a text's form. Text containing a sentinel stays plain, as its segments would be ambiguous."""
        is_ineligible = reduce(or_, map(text.contains, self.marks.values()), text == "")
        fim_form = when(spm_draw % 100 < self.spm_percent, SPM).otherwise(PSM)
        return when(is_ineligible | (fim_draw % 100 >= self.percent), PLAIN).otherwise(
            fim_form
        )


def _to_string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _split_units(texts: pa.Array, unit: str) -> pa.LargeListArray:
    """Split each text into units using byte offsets. Arrow's split kernels would require a separator and drop it."""
    buffer = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(texts)], texts), _to_string_scalar("")
    )[0].as_buffer()
    utf8_bytes = np.frombuffer(buffer, np.uint8)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.ones(len(utf8_bytes) + 1, bool)
    is_boundary[1:-1] = _UNIT_START_PREDICATES[unit](utf8_bytes[:-1], utf8_bytes[1:])
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    units = pa.LargeStringArray.from_buffers(
        len(unit_offsets) - 1, pa.py_buffer(unit_offsets), buffer
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(unit_offsets, text_offsets), units
    )


def _extract_portion_pieces(
    units: pa.LargeListArray, first: int, split_points: list[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each role's partial segments for the chunk of `PORTION_UNITS` units starting at batch offset ``first``."""
    chunk = pa.LargeListArray.from_arrays(
        np.clip(units.offsets, first, first + PORTION_UNITS), units.values
    )
    flat_units = pc.list_flatten(chunk)
    parent_indices = pc.list_parent_indices(chunk)
    positions = pc.subtract(
        np.arange(first, first + len(flat_units)), units.offsets.take(parent_indices)
    )
    past_prefix, past_middle = (
        pc.greater_equal(positions, end.take(parent_indices)) for end in split_points
    )
    for role_mask in (
        pc.invert(past_prefix),
        pc.and_not(past_prefix, past_middle),
        past_middle,
    ):
        offsets = np.searchsorted(
            parent_indices.filter(role_mask), np.arange(len(units) + 1)
        )
        yield pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, flat_units.filter(role_mask)),
            _to_string_scalar(""),
        )


def _split_into_pieces(
    units: pa.LargeListArray, split_points: list[pa.Array]
) -> dict[str, pa.Array]:
    """Split each text into one segment per role, given the unit offsets at which its prefix and middle end."""
    chunks = [
        _extract_portion_pieces(units, first, split_points)
        for first in range(0, len(units.values) + 1, PORTION_UNITS)
    ]
    parts_by_role = zip(*map(list, chunks), strict=True)
    return {
        role: pc.binary_join_element_wise(*parts, _to_string_scalar(""))
        for role, parts in zip(ROLES, parts_by_role, strict=True)
    }


def _rearrange_batch(batch: pa.RecordBatch, config: InfillingConfig) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.large_string())
    units = _split_units(texts, config.unit)
    unit_counts = pc.list_value_length(units)
    split_points = [
        batch[name].to_numpy() % (unit_counts.to_numpy() + 1)
        for name in ("one_cut", "other_cut")
    ]
    segments = _split_into_pieces(
        units, [pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)]
    )
    for form, role_order in _ROLE_ORDERS.items():
        parts = [
            part
            for role in role_order
            for part in (_to_string_scalar(config.marks[role]), segments[role])
        ]
        texts = pc.if_else(
            pc.equal(batch["form"], form),
            pc.binary_join_element_wise(*parts, _to_string_scalar("")),
            texts,
        )
    is_plain = pc.equal(batch["form"], PLAIN)
    lengths = {
        f"{role}_chars": pc.if_else(is_plain, None, pc.utf8_length(segments[role]))
        for role in ROLES[:2]
    }
    columns = {
        "row": batch["row"],
        "text": texts.cast(batch["text"].type),
        "form": batch["form"],
        "n_units": unit_counts,
    }
    return pa.record_batch(columns | lengths)


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Rearrange the ``text`` of ``(doc_id, text)`` rows so that a model learns to generate a missing middle segment.

    Two split points, sampled uniformly from the boundaries of the text's ``n_units`` units, define a prefix, a middle
    and a suffix, any of which may be empty. The ``form`` psm emits prefix, suffix and middle, each preceded by its
    sentinel; spm puts the suffix first; plain leaves the text unchanged. ``prefix_chars`` and ``middle_chars`` are
    lengths in code points, and are null for plain rows. `restored` inverts the transformation.

    Null text becomes an empty string, which stays plain. Long texts are not truncated. Duplicate rows are preserved and
    split identically, as are equal texts with a null ``doc_id``. All input columns are kept, except those whose names
    collide with the added columns. Empty input produces empty output.
    """

    def transform_batches(batches: Batches) -> Batches:
        return (
            _rearrange_batch(batch, config) for batch in split_batches_by_size(batches)
        )

    text, (split_draw_a, split_draw_b, *form_draws) = null_to_empty(
        "text"
    ), config.draws(col("doc_id"))
    sampled_columns = {
        "one_cut": split_draw_a,
        "other_cut": split_draw_b,
        "form": config.form(text, *form_draws),
    }
    texts = project(
        documents, row=struct("*").dropFields("text"), text=text, **sampled_columns
    )
    added_schema = StructType.fromDDL(
        "text string, form string, n_units bigint, prefix_chars bigint, middle_chars bigint"
    )
    return unwrap_rows(
        map_batches(
            texts, transform_batches, StructType([texts.schema["row"], *added_schema])
        ),
        added_schema.names,
    )


def restored(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by `fill_in_middle`."""

    def extract_segment(role: str) -> Column:
        after_sentinel = substring_index(text, config.marks[role], -1)
        other_sentinels = [
            sentinel
            for other_role, sentinel in config.marks.items()
            if other_role != role
        ]
        return reduce(
            lambda acc, sentinel: substring_index(acc, sentinel, 1),
            other_sentinels,
            after_sentinel,
        )

    return when(form == PLAIN, text).otherwise(concat(*map(extract_segment, ROLES)))
