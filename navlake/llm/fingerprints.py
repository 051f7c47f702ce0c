"""Document fingerprints from what follows the common words of a text.

A common word (an anchor) marks a spot; the next content words after it,
other anchors skipped, are the spot's signature.  Page furniture has few such
words, so signatures describe the prose.  The fingerprint is the set of
signature hashes, and the likeness of two is their Jaccard index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words of English, German, French and Spanish.
ANCHORS = """
    the of and to in a is that it for was on with as be by this are at an from
    der die und den von zu das mit sich des auf nicht ist im dem ein
    le la les de et un une du en que est pour dans qui sur pas par au
    el los las y se del con por su para al lo no
""".split()
CHAIN = 2
# Texts with fewer anchors than one in so many characters get further ones, chosen by hash, all over their length.
SPARSE = 72
_MARK = "\u0001"


def _anchor_pattern() -> str:
    """One of the anchors with a space before it; the first letter decides which are tried."""
    letters = {a[0]: [b[1:] for b in ANCHORS if b[0] == a[0]] for a in ANCHORS}
    return f" (?:{'|'.join(f'{first}(?:{"|".join(rest)})' for first, rest in letters.items())})(?= )"


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The distinct hashes of ``chain`` content words after each anchor, in order.

    The start of a text counts as an anchor.  In a text with few anchors every
    fourth word or so is one too, chosen by its hash, so that the whole text
    counts.  A text of anchors alone has one signature; null and empty texts
    have none.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.concat(F.lit(_MARK), F.regexp_replace(words, _anchor_pattern(), _MARK))
    word = f" [^ {_MARK}]++"
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK}(?=({word}(?:{_MARK}*+{word}){{0,{chain - 1}}}))"), F.lit(1))
    chains = F.array_remove(F.split(F.translate(F.array_join(chains, "|"), _MARK, ""), r"\|"), "")

    def chosen(own: Column) -> Column:
        picked = F.transform(own, lambda w, i: F.when(F.pmod(F.xxhash64(w), F.lit(4)) == 0, F.array_join(F.slice(own, i + 1, chain), " ")))
        return F.filter(picked, lambda c: c.isNotNull())

    def complete(own: Column) -> Column:
        more = F.flatten(F.transform(F.array(F.split(F.trim(words), " +")), chosen))
        return F.when(F.size(own) * SPARSE >= F.length(text), own).when(F.trim(words) == "", own).when(
            F.size(own) == 0, F.array(words)).otherwise(F.concat(own, more))
    # As items of a list, the chains and words are found once and then looked at several times.
    own = F.flatten(F.transform(F.array(chains), complete))
    hashes = F.transform(own, lambda c: F.xxhash64(c).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    return F.coalesce(F.array_sort(F.array_distinct(hashes)), F.array().cast("array<int>"))


def as_text(found: Column) -> Column:
    """Signatures as one string."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h))), " ")


def fingerprint(text: Column) -> Column:
    """A text's signatures as one string; equal texts have equal ones."""
    return as_text(signatures(text))


def length_band(size: Column, least: float) -> Column:
    """Sets whose likeness reaches ``least`` lie in the same or in neighbouring bands of length."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.lit(-1.0) / F.log(F.lit(least)))


def alike(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard index of two lists of distinct signatures, 0 to 1; two empty ones are alike.

    With ``least``, lists whose lengths rule that likeness out are not
    compared and give 0.
    """
    shared = F.size(F.array_intersect(a, b))
    index = F.when(a == b, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
    if not least:
        return index
    apart = F.abs(length_band(F.size(a), least) - length_band(F.size(b), least)) > 1
    return F.when(apart, 0.0).otherwise(index)


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """``alike`` for two fingerprints."""
    return alike(*(F.filter(F.split(x, " "), lambda s: s != "") for x in (left, right)), least)
