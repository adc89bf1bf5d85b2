"""Split rows by membership in an id table, without shuffling the non-members.

An id table of any size is reduced to a Bloom filter that fits within the broadcast limit. Only the
rows that pass the filter are joined with the id table itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from placemill.operators.small_tables import (
    MeasuredTable,
    skew_safe_join,
    get_broadcast_limit,
    checkpoint_and_measure,
)
from placemill.storage.workspace import checkpoint, materialize

# 64-bit words per page. The filter has one row per page, and one word per id up to the size limit.
_PAGE_WORDS = 32
# Upper bound on the size of a page in a broadcast hash table.
_PAGE_BYTES = 8 * _PAGE_WORDS + 160
# Number of bits set per id, all in the same word.
_BITS_PER_ID = 4


def split_by_membership(
    df: DataFrame, ids: MeasuredTable
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose id is in ``ids``, a table of one integer column, and the other rows.

    The comparison is null-safe. Almost none of the unmatched rows are shuffled.
    """
    key = ids.table.columns
    if ids.fits(key):
        return skew_safe_join(df, ids, key, "semi"), skew_safe_join(
            df, ids, key, "anti"
        )
    flagged = _with_bloom_filter_flag(df, ids)
    candidates = materialize(flagged.filter("_passes").drop("_passes"), "passing")
    false_positive_ids = checkpoint_and_measure(
        skew_safe_join(candidates.select(key).distinct(), ids, key, "anti")
    )
    matched, false_positives = (
        skew_safe_join(candidates, false_positive_ids, key, how)
        for how in ("anti", "semi")
    )
    return matched, flagged.filter("NOT _passes").drop("_passes").union(false_positives)


def _with_bloom_filter_flag(df: DataFrame, ids: MeasuredTable) -> DataFrame:
    """Add ``_passes``, which is true for every id in ``ids`` and for a few false positives."""
    (key,) = ids.table.columns
    num_pages = max(
        1,
        min(
            ids.rows // _PAGE_WORDS, get_broadcast_limit(df.sparkSession) // _PAGE_BYTES
        ),
    )
    page, word, mask = _bloom_filter_address(key, num_pages)
    words = [bit_or(expr(f"if(word = {i}, bits, 0)")) for i in range(_PAGE_WORDS)]
    addresses = ids.table.select(
        page.alias("_page"), word.alias("word"), mask.alias("bits")
    )
    bloom_filter = checkpoint(
        addresses.groupBy("_page").agg(array(*words).alias("_words"))
    )
    might_contain = get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
    joined = df.withColumn("_page", page).join(broadcast(bloom_filter), "_page", "left")
    return joined.select(*df.columns, might_contain.alias("_passes"))


def _bloom_filter_address(key: str, num_pages: int) -> tuple[Column, Column, Column]:
    """Derive an id's page index, word index and bit mask from separate slices of its hash."""
    hashed = xxhash64(col(key).cast("bigint"))
    one = lit(1).cast("bigint")

    def slice_hash(index: int, modulus: int) -> Column:
        return pmod(shiftright(hashed, 6 * index), lit(modulus)).cast("int")

    bits = [
        call_function("shiftleft", one, slice_hash(index, 64))
        for index in range(_BITS_PER_ID)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return (
        slice_hash(_BITS_PER_ID + 1, num_pages),
        slice_hash(_BITS_PER_ID, _PAGE_WORDS),
        mask,
    )
