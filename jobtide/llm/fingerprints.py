"""Document fingerprints: one-permutation MinHash as Spark column expressions.

Every word shingle of a text is hashed once. The leading bits of a hash choose
one of 128 bins and each bin keeps its smallest hash. An empty bin borrows the
value of a filled one, found by trying bins that hashes of its own number pick
(optimal densification), so texts that fill the same bins borrow alike. Eight low-order
bits of each bin are kept; chance agreement of those bits is taken out of the
estimated likeness. All of it stays inside the row: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
KEPT_BITS = 8
SHINGLE_WORDS = 5
#: Bins that an empty one tries; when all are empty too, a hash ranks the filled ones.
TRIES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles, repeats included.

    A text of one to four words is one shingle; null and texts without words share one hash.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")

    def grams(w: Column) -> Column:
        heads = F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(heads, lambda h, i: F.xxhash64(h, *[F.get(w, i + j) for j in range(1, SHINGLE_WORDS)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda w: F.when(F.size(w) == 0, F.array(F.xxhash64(F.lit("")))).otherwise(grams(w)))


def signature(text: Column) -> Column:
    """The kept bits of each bin, as an array of 128 small numbers; equal texts have equal signatures."""

    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def ranked(mins: Column, b: Column) -> Column:
        return F.array_min(F.transform(mins, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("o"), h.alias("h"))))["h"]

    def filled(mins: Column) -> Column:
        bins = F.sequence(F.lit(0).cast("long"), F.lit(2 ** BIN_BITS - 1).cast("long"))
        held = _let(F.map_from_arrays(F.transform(mins, _bin), mins),
                    lambda own: F.transform(bins, lambda b: F.try_element_at(own, b)))
        return _let(held, lambda own: F.transform(own, lambda h, b: F.coalesce(
            h, *[F.get(own, _bin(F.xxhash64(b, F.lit(i))).cast("int")) for i in range(TRIES)], ranked(mins, b))
            .bitwiseAND(F.lit(2 ** KEPT_BITS - 1)).cast("short")))

    return _let(_let(F.sort_array(shingle_hashes(text)), smallest), filled)


def packed(sig: Column) -> Column:
    """A signature as hexadecimal text, two digits a bin."""
    return F.lower(F.array_join(F.transform(sig, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles from their signatures, 0 to 1."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0 ** -KEPT_BITS
    return F.greatest((same / F.lit(2.0 ** BIN_BITS) - chance) / (1 - chance), F.lit(0.0))
