"""Fingerprints of texts that shrink with edit distance, as plain column expressions.

An order MinHash looks at the word pairs that a text holds, each numbered by how
often it came before.  The smallest of them under a random order, put back in text
order, are hashed together.  Two texts agree in such a hash only if they share
these pairs *and* have them in the same order, so moved passages count as edits,
which a plain MinHash does not see.

One random order serves all slots of a fingerprint: the high bits of a pair's rank
choose its slot, the rest its order there.  Everything happens inside one row:
nothing is shuffled, and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BITS = 5
"""A fingerprint has two to this power slots."""

_PLACE_BITS = 31
"""Bits for a pair's place in the text, as many as an array can need; the rank has the others."""


def order_minhash(text: Column) -> Column:
    """The fingerprint of ``text``: a hash for each of up to 32 slots, blank-separated.

    Words are runs of non-blank characters, compared exactly; a single word counts
    as a pair.  Each slot hashes its two smallest numbered pairs in text order.
    Equal texts have equal fingerprints.  Slots that no pair falls into are left
    out, so a null text and one without words have the fingerprint ``''``.
    """
    items = _let(_ranked_pairs(text), lambda s: F.when(F.size(s) > 0, _let(_smallest_numbered(s), _slot_hashes)))
    return F.coalesce(F.array_join(items, " "), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots of two fingerprints, 0 to 1, among those that either fills.

    Two fingerprints without slots are alike.
    """
    slots = lambda hashes: F.transform(hashes, lambda h: F.substring(h, 1, 2))
    compare = lambda a, b: F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(slots(a), slots(b))))
    split = lambda f: F.split(f, " ")
    return F.when(one == other, 1.0).otherwise(_let(split(one), lambda a: _let(split(other), lambda b: compare(a, b))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ranked_pairs(text: Column) -> Column:
    """Rank and place of each two successive words, sorted."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(text, " "), "")
    firsts = lambda w: F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1)))
    pair = lambda w: lambda word, place: _item(F.xxhash64(word, F.get(w, place + 1)), place)
    return F.sort_array(_let(words, lambda w: F.transform(firsts(w), pair(w))))


def _item(rank: Column, place: Column) -> Column:
    """A rank and a place in one number, which sorts by rank, then place."""
    return F.shiftleft(F.shiftright(rank, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place.cast("long"))


def _rank(item: Column) -> Column:
    return F.shiftright(item, _PLACE_BITS)


def _place(item: Column) -> Column:
    return item.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def _slot(item: Column) -> Column:
    return F.shiftright(item, 64 - SLOT_BITS)


def _smallest_numbered(items: Column) -> Column:
    """The two smallest items of each slot, when every repetition of a pair has a rank of its own."""
    new = F.filter(items, lambda x, i: ~F.coalesce(_rank(x) == _rank(F.get(items, i - 1)), F.lit(False)))
    return _let(F.sort_array(F.concat(_let(new, _smallest), _repetitions(items))), _smallest)


def _smallest(items: Column) -> Column:
    return F.filter(items, lambda x, i: (i < 2) | (_slot(F.get(items, i - 2)) != _slot(x)))


def _repetitions(items: Column) -> Column:
    """All but the first item of each pair, ranked anew by pair and number."""
    places = F.sequence(F.lit(0), F.size(items) - 1)
    again = F.filter(places, lambda i: _rank(F.get(items, i)) == _rank(F.get(items, i - 1)))

    def renumber(a: Column) -> Column:
        # The first item of each pair is not in the list, so neighbours in it repeat one pair.
        begins = F.filter(F.sequence(F.lit(0), F.size(a) - 1), lambda j: (j == 0) | (a[j] != F.get(a, j - 1) + 1))
        count = lambda b: F.zip_with(b, F.concat(F.slice(b, 2, F.size(b)), F.array(F.size(a))), lambda x, y: F.sequence(F.lit(1), y - x))
        number = lambda i, n: _item(F.xxhash64(_rank(items[i]), n), _place(items[i]))
        return F.zip_with(a, F.flatten(_let(begins, count)), number)

    return _let(again, lambda a: F.when(F.size(a) > 0, renumber(a)).otherwise(F.array().cast("array<bigint>")))


def _slot_hashes(items: Column) -> Column:
    """Slot number and hash of each slot's items in text order, as ten hexadecimal digits."""
    begins = F.filter(F.sequence(F.lit(0), F.size(items) - 1), lambda i: (i == 0) | (_slot(items[i]) != _slot(F.get(items, i - 1))))

    def sign(i: Column) -> Column:
        a, b = F.get(items, i), F.get(items, i + 1)
        both = F.when(_place(a) < _place(b), F.xxhash64(_rank(a), _rank(b))).otherwise(F.xxhash64(_rank(b), _rank(a)))
        hashed = F.when(_slot(a) == _slot(b), both).otherwise(F.xxhash64(_rank(a)))
        return F.format_string("%02x%08x", _slot(a) + (1 << SLOT_BITS - 1), F.shiftrightunsigned(hashed, 32))

    return F.transform(begins, sign)
