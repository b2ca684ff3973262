"""Document fingerprints by Order MinHash.

A text's k-mers (runs of words; very long words count as overlapping runs of
characters, for texts without spaces) are numbered by occurrence, so that repeats
count, and hashed.  The hash range is cut into slices; from each slice the
smallest hashes are selected, put back into text order and hashed together.
Two texts agree on a slice when they share its smallest k-mers in the same
order, which edits and moved passages both disturb.

Everything is built from DataFrame functions on arrays inside a row.  A hash
and the place of its k-mer are packed into one number, so that sorting works
on plain arrays of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Slices of the hash range (a power of two), each giving one part of the fingerprint.
SLICES = 32
#: Words of a k-mer, and k-mers selected from each slice.
WORDS, SELECTED = 3, 2
#: Words of more characters than this are cut into runs of so many characters, one from each character on.
LONG_WORD, RUN = 16, 4
_CHAR = r"[^\x20\x09-\x0D]"
_SHORT = rf"(?<!{_CHAR}){_CHAR}{{1,{LONG_WORD}}}+(?!{_CHAR})"
#: Takes a short word whole, or one character of a long word; group 1 is the word or the run that starts there.
_PARTS = rf"(?=({_SHORT}|{_CHAR}{{{RUN}}}))(?:{_SHORT}|{_CHAR})"
#: Low bits that hold a k-mer's place in its text; the rest holds its hash.
PLACE_BITS = 26
#: Rows that share one ordered group when neighbours are looked up.
GROUP_ROWS, MAX_GROUPS = 250, 65_536


def _pack(value: Column, place: Column) -> Column:
    """Hash (without sign) above, place below."""
    return F.shiftleft(F.shiftrightunsigned(value, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place.cast("long"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("long"))


def add_fingerprint(df: DataFrame, text: str, output: str) -> DataFrame:
    """Add ``output``: an array with one number for each slice that has k-mers.

    A number's leading bits are its slice.  Equal texts have equal
    fingerprints.  A text of fewer than three words has one k-mer, the whole
    text; null and empty texts have an empty fingerprint.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_PARTS), F.lit(1))
    df = df.withColumn("_words", words)
    # k-mers: every word with its successors; the last ones of a longer text are incomplete and left out.
    kmers = F.transform("_words", lambda w, i: _pack(
        F.xxhash64(w, *[F.get("_words", i + n) for n in range(1, WORDS)]), i))
    kmers = F.slice(kmers, F.lit(1), F.greatest(F.size("_words") - (WORDS - 1), F.least(F.size("_words"), F.lit(1))))
    df = df.withColumn("_sorted", F.sort_array(kmers)).drop("_words")

    # Runs of equal hashes are the occurrences of one k-mer, in text order.
    kmer = lambda x: F.shiftright(x, PLACE_BITS)
    starts = F.filter(F.transform("_sorted", lambda x, i: F.when((i == 0) | (kmer(x) != kmer(F.get("_sorted", i - 1))), i)),
                      lambda i: i.isNotNull())
    df = df.withColumn("_starts", starts)
    single = F.size("_starts") == F.size("_sorted")
    hashed = lambda x, n: _pack(F.xxhash64(kmer(x), n), _place(x))
    numbered = F.flatten(F.transform("_starts", lambda start, r: F.transform(
        F.slice("_sorted", start + 1, F.coalesce(F.get("_starts", r + 1), F.size("_sorted")) - start), lambda x, n: hashed(x, n))))
    df = df.withColumn("_numbered", F.sort_array(
        F.when(single, F.transform("_sorted", lambda x: hashed(x, F.lit(0)))).otherwise(numbered))).drop("_sorted", "_starts")

    # The smallest of each slice: those whose slice began fewer than SELECTED rows ago.
    part = lambda x: F.shiftright(x, 63 - (SLICES.bit_length() - 1))
    chosen = F.filter("_numbered", lambda x, i: F.coalesce(part(F.get("_numbered", i - SELECTED)) != part(x), F.lit(True)))
    df = df.withColumn("_chosen", chosen).drop("_numbered")

    # Each slice's selection in text order, hashed together; its first member speaks for it.
    def joined(x: Column, i: Column) -> Column:
        own = F.filter(F.slice("_chosen", i + 1, SELECTED), lambda y: part(y) == part(x))
        ordered = F.transform(F.array_sort(F.transform(own, lambda y: F.struct(_place(y).alias("p"), kmer(y).alias("h")))), lambda s: s["h"])
        first = F.coalesce(part(F.get("_chosen", i - 1)) != part(x), F.lit(True))
        return F.when(first, F.shiftleft(part(x), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(ordered), 32)))

    return df.withColumn(output, F.filter(F.transform("_chosen", joined), lambda x: x.isNotNull())).drop("_chosen")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common k-mers in the same order, 0 to 1 (both empty: 1).

    A slice agrees only if all of its selected k-mers do, so the share of equal
    slices is brought back to the scale of single k-mers.
    """
    slices = lambda f: F.transform(f, lambda x: F.shiftright(x, 32))
    union = F.size(F.array_union(slices(a), slices(b)))
    return F.when(union == 0, 1.0).otherwise(F.pow(F.size(F.array_intersect(a, b)) / F.greatest(union, F.lit(1)), F.lit(1 / SELECTED)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, ten digits for each slice."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def with_guests(docs: DataFrame, order: str, value: str) -> tuple[DataFrame, WindowSpec]:
    """Rows arranged so that ``lead`` finds each row's next one by ``order``.

    Rows are cut into ordered groups of even size at quantiles of ``order``,
    so no task sorts them all.  Each group also receives a guest: the first
    row of the group after it, and the last group the first row of all.
    Returns the rows with a column ``_guest`` (drop rows where it is 1 after
    using the window) and the window.  Ties are ordered by ``value``; a null
    order comes last.
    """
    text = F.coalesce(value, F.lit(""))
    groups = max(1, min(MAX_GROUPS, docs.select(F.count(order)).first()[0] // GROUP_ROWS))
    cuts = [] if groups == 1 else docs.select(F.percentile_approx(
        order, F.array(*[F.lit(i / groups) for i in range(1, groups)]), F.lit(100 * groups))).first()[0]
    cuts = sorted(set(cuts))
    group = F.lit(0)
    if cuts:  # number of cuts up to the value, by bisection
        steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
        table = F.array(*[F.lit(c) for c in cuts])
        group = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
            F.get(table, at + step - 1) <= F.col(order), at + step).otherwise(at))
        group = F.when(F.col(order).isNull(), F.lit(len(cuts))).otherwise(group)
    placed = docs.withColumn("_group", group)

    # One row per group: at most MAX_GROUPS, so they can be broadcast.
    firsts = placed.groupBy("_group").agg(F.min(order).alias("_first"))
    before = F.lag("_group").over(Window.orderBy("_group"))
    last = F.max("_group").over(Window.partitionBy())
    firsts = firsts.select(F.col("_group").alias("_own"), "_first", F.coalesce(before, last).alias("_before"))
    guests = (placed.join(F.broadcast(firsts), (F.col("_group") == F.col("_own")) & F.col(order).eqNullSafe(F.col("_first")))
              .groupBy(F.col("_before").alias("_group")).agg(F.min(text).alias(value)).withColumn("_guest", F.lit(1)))
    rows = placed.withColumn("_guest", F.lit(0)).unionByName(guests, allowMissingColumns=True)
    return rows, Window.partitionBy("_group").orderBy("_guest", F.col(order).asc_nulls_last(), text)


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited form, and compare with the next document.

    The edited text has its last quarter of characters replaced by as many (or
    all) from the start of the next document by doc_id; after the last
    document comes the first.  Returns doc_id, n_chars, edited (text),
    fingerprint, edited_fingerprint, near_edited and near_next.  A null text
    counts as empty, and two empty texts are alike.
    """
    rows, by_order = with_guests(docs.select("doc_id", "text"), "doc_id", "text")
    rows = add_fingerprint(rows.withColumn("text", F.coalesce("text", F.lit(""))), "text", "fingerprint")
    rows = rows.withColumn("_next", F.lead("text").over(by_order)).withColumn("_next_print", F.lead("fingerprint").over(by_order))
    rows = rows.filter("_guest = 0").withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("_next", F.lit(1), cut))
    rows = add_fingerprint(rows.select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", "_next_print"), "edited", "edited_fingerprint")
    return rows.select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("_next_print")).alias("near_next"))
