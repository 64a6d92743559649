"""Finding and removing lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words; it matches another when their Jaccard
similarity is at least 0.8. Words are ordered by rarity, counted over the whole
corpus. Two sets that match must share one of their rarest words, so only the
beginnings of the ordered sets meet in the join; lengths, the shared word's
positions and a parity bitmap of each set rule out most of what meets, and the
full sets decide.

Equal lines are one from the start. Most lines that vary a common one match the
earliest line with the same rare word; only lines without such a match meet
all the others, so a group of many variants doesn't pair each with each.
Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.8
# So many bits of a word's fingerprint tell it from others: of a billion different words a few pairs share them.
WORD_BITS = 58
# Rarity is counted for groups of words that share so many leading bits of their fingerprint.
RARITY_BITS = 18
_EDGES = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line) of every line, counted from 0, that matches an earlier one.

    Earlier is a smaller doc_id, then a smaller line number. A line is judged
    against all earlier ones, those that repeat something themselves included.
    Lines without any word never match. Words are compared by fingerprints of
    58 bits. An empty table and null texts have no lines.
    """
    lines = _lines(docs)
    # One aggregate without choice of columns, so that all its readers share what it deals out.
    whole = _sets(lines, _rarity(lines)).groupBy("key").agg(F.min(F.struct("at", "members")).alias("earliest"))
    whole = whole.select("key", F.col("earliest.at").alias("first"), F.col("earliest.members").alias("members"))
    starts = _starts(whole)
    earliest = Window.partitionBy("word").orderBy("doc", "line", "key")
    led = starts.withColumns({f"lead_{c}": F.first(c).over(earliest) for c in starts.columns if c != "word"})
    near = led.where(_may_match(F.col, lambda c: F.col(f"lead_{c}"))).select("key", F.col("lead_key").alias("other"))
    matched = _verified(near, whole)
    rest = _starts(whole.join(matched, "key", "left_anti")).alias("a")
    mine, others = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    meets = rest.join(starts.alias("b"), (mine("word") == others("word")) & _may_match(mine, others) & _may_begin(mine, others))
    matched = matched.unionByName(_verified(meets.select("a.key", F.col("b.key").alias("other")), whole))
    repeats = whole.select("key", "first").join(matched.withColumn("matched", F.lit(True)), "key", "left")
    found = lines.select("key", "at").join(repeats, "key").where((F.col("at") > F.col("first")) | F.col("matched"))
    return found.select("at.doc_id", "at.line")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated lines, with the same columns and rows. Rows that share a doc_id lose the same lines."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    # The caller's columns travel in one, so that none of their names can clash.
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(gone, F.col("id") == F.col("doc_id"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word with its place, the fingerprint of its text and its words; lines of the same text share a fingerprint."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(F.btrim("text", F.lit(_EDGES)) != "")
    words = F.split(F.btrim(F.lower("text"), F.lit(_EDGES)), _SEPARATORS)
    return lines.select(F.xxhash64("text").alias("key"), F.struct("doc_id", "line").alias("at"), words.alias("words"))


def _rarity(lines: DataFrame) -> Column:
    """An array with the magnitude of the count of each group of words; its size is fixed."""
    group = F.shiftrightunsigned(F.xxhash64("word"), 64 - RARITY_BITS).cast("int").alias("group")
    counted = lines.select(F.explode("words").alias("word")).groupBy(group).agg(F.count("*").alias("n"))
    groups = lines.sparkSession.range(1 << RARITY_BITS).select(F.col("id").cast("int").alias("group"), F.lit(0).cast("long").alias("n"))
    counts = counted.unionByName(groups).groupBy("group").agg(F.sum("n").alias("n"))
    level = F.least(F.round(1.2 * F.log2(F.col("n") + 1)), F.lit(31)).cast("int").alias("level")
    return counts.agg(F.transform(F.sort_array(F.collect_list(F.struct("group", level))), lambda g: g["level"]).alias("levels")).scalar()


def _sets(lines: DataFrame, rarity: Column) -> DataFrame:
    """The ordered set of each line: rarity above fingerprint bits in one number, so that sorting orders by both."""
    def member(h: Column) -> Column:
        level = F.get("rarity", F.shiftrightunsigned(h, 64 - RARITY_BITS).cast("int"))
        return F.coalesce(F.shiftleft(level.cast("long"), WORD_BITS).bitwiseOR(h.bitwiseAND((1 << WORD_BITS) - 1)), F.lit(0).cast("long"))

    def of_words(words: Column) -> Column:
        return F.array_distinct(F.transform(F.transform(words, lambda w: F.xxhash64(w)), member))

    # Words are named once: otherwise the optimizer would let each row carry the array of rarities.
    members = F.sort_array(_bound(F.col("words"), of_words))
    # The optimizer puts the array back into the one expression that reads it, so no row carries it; a
    # generator of one row keeps it from working out the members again wherever they are read.
    sets = lines.select("key", "at", "words", rarity.alias("rarity")).select("key", "at", members.alias("members"))
    return sets.select("key", "at", F.explode(F.array("members")).alias("members"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parity() -> Column:
    """64 bits, each telling whether an odd number of members fall on it: sets that differ in d members differ in at most d bits."""
    return F.aggregate("members", F.lit(0).cast("long"), lambda bits, m: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), m.bitwiseAND(63))))


def _starts(whole: DataFrame) -> DataFrame:
    """One row for each of the rarest words of a set: as many as a matching set can't lack all of."""
    length = F.col("n") - F.ceil(F.col("n") * THRESHOLD).cast("int") + 1
    # Joins would ask for values that aren't null themselves, and then the rows would be dealt out once for each reader.
    n, bits = F.coalesce(F.size("members"), F.lit(0)), F.coalesce(_parity(), F.lit(0).cast("long"))
    sized = whole.select("key", F.col("first.doc_id").alias("doc"), F.col("first.line").alias("line"), "members", n.alias("n"), bits.alias("bits"))
    starts = sized.select("key", "doc", "line", "n", "bits", F.posexplode(F.slice("members", 1, length)).alias("i", "member"))
    # What meets by chance is sorted out later, so half the fingerprint will do here.
    return starts.select("key", "doc", "line", "n", "bits", "i", F.hash("member").alias("word")).dropna()


def _needed(n: Column, m: Column) -> Column:
    """How many members sets of these sizes share at least when they match."""
    return F.ceil((n + m) * (THRESHOLD / (1 + THRESHOLD)) - 1e-9)


def _may_match(a, b) -> Column:
    """Whether set ``b`` comes first and lengths, positions of the shared word and bitmaps allow a match."""
    needed = _needed(a("n"), b("n"))
    ahead = F.least(a("i"), b("i")) + F.least(a("n") - a("i"), b("n") - b("i"))
    differing = F.bit_count(a("bits").bitwiseXOR(b("bits")))
    earlier = (b("doc") < a("doc")) | (b("doc") == a("doc")) & (b("line") < a("line"))
    return earlier & (ahead >= needed) & (F.least(a("n"), b("n")) >= needed) & (differing <= a("n") + b("n") - 2 * needed)


def _may_begin(a, b) -> Column:
    """Whether the shared word can be the rarest one that two matching sets share: all the others follow it in both."""
    return F.least(a("n") - a("i"), b("n") - b("i")) >= _needed(a("n"), b("n"))


def _verified(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The keys whose full set matches the other's."""
    members = whole.select("key", "members")
    other = members.select(F.col("key").alias("other"), F.col("members").alias("others"))
    joined = pairs.distinct().join(members, "key").join(other, "other")
    shared = F.size(F.array_intersect("members", "others"))
    return joined.where(shared >= _needed(F.size("members"), F.size("others"))).select("key").distinct()
