"""Apply the fill-in-the-middle (FIM) transformation to train left-to-right models on infilling.

Each text is split at two positions derived from its ID, and the middle is moved to the end::

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle

Split points are sampled in code points and converted to UTF-8 byte offsets by a
:class:`Utf8OffsetIndex` over a whole slice of texts. No shuffle is needed, and sampling is
deterministic across task retries.

See M. Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022.
"""

from functools import partial, reduce
from itertools import permutations, product
from operator import or_
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from placemill.functions.columns import ColumnOrName, as_column
from placemill.llm.offsets import Utf8OffsetIndex
from placemill.llm.text import (
    SLICE_BYTES,
    apply_in_slices,
    to_byte_buffer,
    from_byte_buffer,
    sanitize_text,
)

Unit = Literal["chars", "bytes"]

_SAMPLE_SCHEMA = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"

# Output order of the prefix (0), middle (1) and suffix (2) segments for each form.
_SEGMENT_ORDERS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}


class FimMarkers(NamedTuple):
    """Sentinel tokens inserted before each of the three segments."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


def fill_in_middle(
    text: ColumnOrName,
    key: ColumnOrName,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    markers: FimMarkers = FimMarkers(),
    unit: Unit = "chars",
    window_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct of the text's code point count ``n``, ``form``, segment sizes and ``output``.

    About ``percent`` percent of texts are transformed, ``spm_percent`` percent of those as ``spm``
    and the rest as ``psm``. Their segment sizes are ``prefix_chars`` and ``middle_chars``, either
    of which may be 0. All other texts are ``plain`` and have null sizes. Random values are derived
    from the SHA-256 of ``seed:key``, so use a different seed for each epoch. With ``unit="bytes"``,
    split points are sampled uniformly over bytes and rounded down to a character boundary.

    Null and empty texts produce an empty plain output, and texts containing a marker stay plain.
    Texts of any length are processed in full, indexing at most ``window_bytes`` at a time. A null
    key is treated as an empty string, and duplicate rows produce identical output. As a column
    function, it does not affect other columns, and empty input produces an empty result.
    """
    _validate_markers(markers)
    if unit not in ("chars", "bytes") or not (
        0 <= percent <= 100 and 0 <= spm_percent <= 100
    ):
        raise ValueError(
            "the unit must be chars or bytes, and both shares from 0 to 100"
        )
    clean_text = sanitize_text(text)
    digest = sha2(concat_ws("", lit(f"{seed}:"), as_column(key).cast("string")), 256)
    draws = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = reduce(
        or_,
        map(clean_text.contains, markers),
        (draws[2] % 100 >= percent) | (clean_text == ""),
    )
    form = (
        when(is_plain, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    fim_input = struct(
        clean_text.alias("text"), form.alias("form"), array(*draws[:2]).alias("draws")
    )
    transform = partial(
        _apply_fim, markers=markers, unit=unit, window_bytes=window_bytes
    )
    return apply_in_slices(transform, fim_input, _SAMPLE_SCHEMA, window_bytes)


def restore_text(
    output: ColumnOrName, form: ColumnOrName, markers: FimMarkers = FimMarkers()
) -> Column:
    """Recover the original text from :func:`fill_in_middle` output, or null for an unknown form."""
    _validate_markers(markers)
    output, form = as_column(output), as_column(form)

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(output, end_marker, 1), start_marker, -1)

    prefix, middle, suffix = markers
    middle_text = substring_index(output, middle, -1)
    return (
        when(form == "plain", output)
        .when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
    )


def _validate_markers(markers: FimMarkers) -> None:
    """Reject nested or overlapping markers, which could match falsely at a segment boundary."""
    has_nesting = any(marker in other for marker, other in permutations(markers, 2))
    has_overlap = any(
        other.startswith(marker[start:])
        for marker, other in product(markers, repeat=2)
        for start in range(1, len(marker))
    )
    if has_nesting or has_overlap:
        raise ValueError(
            f"the markers {tuple(markers)} overlap, so texts could not be restored"
        )


def _apply_fim(
    rows: pa.StructArray, markers: FimMarkers, unit: Unit, window_bytes: int
) -> pa.Array:
    data, byte_offsets = to_byte_buffer(rows.field("text"))
    index = Utf8OffsetIndex(data, window_bytes)
    char_offsets = index.to_chars(byte_offsets)

    offsets = char_offsets if unit == "chars" else byte_offsets
    draws = rows.field("draws").flatten().to_numpy().reshape(-1, 2)
    split_points = offsets[:-1, None] + np.sort(draws % (np.diff(offsets)[:, None] + 1))
    split_points = split_points if unit == "chars" else index.to_chars(split_points)
    starts = np.column_stack([byte_offsets[:-1], index.to_bytes(split_points)])
    segments = from_byte_buffer(data, np.append(starts, len(data)))

    form_indices = pc.index_in(
        rows.field("form"), pa.array(_SEGMENT_ORDERS.keys())
    ).to_numpy()
    is_plain = form_indices == 0
    order = np.array(list(_SEGMENT_ORDERS.values()))[form_indices]
    fields = {
        "n": pa.array(np.diff(char_offsets)),
        "form": rows.field("form"),
        "prefix_chars": pa.array(split_points[:, 0] - char_offsets[:-1], mask=is_plain),
        "middle_chars": pa.array(
            split_points[:, 1] - split_points[:, 0], mask=is_plain
        ),
        "output": _join_segments(segments, order, is_plain, markers),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _join_segments(
    segments: pa.Array, order: np.ndarray, is_plain: np.ndarray, markers: FimMarkers
) -> pa.Array:
    """Join each text's three consecutive ``segments`` in ``order``, prefixing markers unless plain."""
    marker_array = pa.array([*markers, ""])
    base_indices = 3 * np.arange(len(order))
    columns = []
    for segment_ids in order.T:
        columns += [
            marker_array.take(np.where(is_plain, 3, segment_ids)),
            segments.take(base_indices + segment_ids),
        ]
    return pc.binary_join_element_wise(*columns, "")
