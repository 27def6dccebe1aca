"""Removal of lines that repeat, exactly or but for a few edits, across a corpus.

Equal lines meet by hash.  Lines within `edits` insertions, deletions or
substitutions meet through segments: a line is cut into `edits + 1` segments, one
of which any such line holds unchanged, at a place that depends on both lengths
and the number of edits before and after it.  Every distinct line therefore
indexes its own segments and probes a few substrings for each length it could
match.  The pairs found are verified with a banded edit distance whose whole
column lies in the bits of one number.

Everything runs as DataFrame expressions; no step needs Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.common import stored, table

EDITS = 1
#: Shorter lines only match exactly; a few edits make another text of them.
NEAR_FROM_CHARS = 40
#: Letters whose counts sort out most pairs before their texts are compared.
COUNTED = "etaoinsr"


def _segments(length: Column, edits: int, number: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line of the given length."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of all substrings to look up; own segments come first.

    With `number` segments before it and `edits - number` after it, a segment can
    be shifted no further than the edits left on either side allow.
    """
    found = [
        (shorter, number, shift)
        for shorter in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(max(-number, shorter - edits + number), min(number, shorter + edits - number) + 1)
    ]
    return sorted(found, key=lambda x: (x[0] != 0 or x[2] != 0, x))


def _segment_keys(line: Column, length: Column, edits: int) -> Column:
    keys = []
    for shorter, number, shift in _probes(edits):
        start, size = _segments(length - shorter, edits, number)
        keys.append(F.xxhash64(length - shorter, F.lit(number), F.substring(line, start + shift + 1, size)))
    return F.array(*keys)


def _letter_counts(line: Column, length: Column) -> Column:
    """Counts of eight frequent letters, seven bits each, in one number."""
    counts = [F.pmod(length - F.length(F.replace(line, F.lit(letter), F.lit(""))), F.lit(128)).cast("long") for letter in COUNTED]
    return reduce(lambda total, count: F.shiftleft(total, 7).bitwiseOR(count), counts)


def _counts_apart(a: Column, b: Column) -> Column:
    """How far two lines' letter counts differ; an edit changes them by two at most."""
    digit = lambda value, place: F.shiftright(value, 7 * place).bitwiseAND(127)
    apart = [F.abs(digit(a, p) - digit(b, p)) for p in range(len(COUNTED))]
    return reduce(lambda x, y: x + y, [F.least(x, 128 - x) for x in apart])


def letters(text: Column) -> Column:
    """The code points of a string, as an array."""
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def band_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two arrays of letters, exact up to `edits` and above it otherwise.

    Columns of the distance matrix follow `b`.  Only cells up to `edits` off the
    diagonal matter, and neighbouring cells differ by one at most, so two bits per
    cell hold a column: whether it rises (`up`) or falls (`down`) against the cell
    before.  The highest bit is the cell `edits` below the diagonal.  Its value is
    followed down the diagonal to the last row, and then along that row.  Lengths
    must exceed `edits` and differ by at most `edits`.
    """
    width = 2 * edits + 1
    full = F.lit((1 << width) - 1).cast("long")
    last = F.size(a) - 1
    flip = lambda bits: bits.bitwiseXOR(full)
    at = lambda bits, place: F.call_function("shiftright", bits, place).bitwiseAND(F.lit(1))

    def equal_rows(column: Column) -> Column:
        """The rows of the band whose letter is the column's."""
        letter = F.get(b, column)
        rows = [column + (place - edits) for place in range(width)]
        bits = [F.when((row >= 0) & (F.get(a, row) == letter), 1 << place).otherwise(0) for place, row in enumerate(rows)]
        return reduce(lambda x, y: x + y, bits).cast("long")

    def step(state: Column, column: Column) -> Column:
        up, down, equal = state["up"], state["down"], state["equal"]
        diagonal = (equal.bitwiseAND(up) + up).bitwiseAND(full).bitwiseXOR(up).bitwiseOR(equal).bitwiseOR(down)
        rises, falls = down.bitwiseOR(flip(diagonal.bitwiseOR(up))), diagonal.bitwiseAND(up)
        beyond = column + edits - last
        place = F.lit(width - 1) - beyond
        change = F.when(beyond <= 0, 1 - at(diagonal, F.lit(width - 1))).otherwise(at(rises, place) - at(falls, place))
        moved = F.shiftright(diagonal, 1)
        return F.struct(
            falls.bitwiseOR(flip(moved.bitwiseOR(rises))).alias("up"),
            moved.bitwiseAND(rises).alias("down"),
            equal_rows(column + 1).alias("equal"),
            (state["distance"] + change).alias("distance"),
        )

    start = F.struct(
        F.lit(((1 << (edits + 1)) - 1) << edits).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        equal_rows(F.lit(0)).alias("equal"),
        F.lit(edits).cast("long").alias("distance"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step, lambda state: state["distance"])


def text_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """`id`, `at` (from 0) and `line` of every line."""
    return df.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "line"))


def _near_pairs(distinct: DataFrame, df: DataFrame, key: str, text: str, edits: int) -> DataFrame:
    """Pairs (`later`, `earlier`) of first places of different lines within `edits`."""
    own = edits + 1
    fields = ["first", "length", "counts"]
    long_enough = distinct.where(F.col("length") >= NEAR_FROM_CHARS)
    index = long_enough.select(*[F.col(c).alias(f"own_{c}") for c in fields], F.explode(F.slice("keys", 1, own)).alias("key"))
    probe = long_enough.select(*fields, F.explode("keys").alias("key"))
    longer = (F.col("length") > F.col("own_length")) | (F.col("first") > F.col("own_first"))
    close = _counts_apart(F.col("counts"), F.col("own_counts")) <= 2 * edits
    found = stored(probe.join(index, "key").where(longer & close).select("first", "own_first").distinct(), "line-candidates")

    # only the lines that stand in a candidate pair are fetched from their texts
    needed = found.select("first").union(found.select("own_first")).distinct()
    places = needed.groupBy("first.id").agg(F.collect_set("first.at").alias("places"))
    held = df.select(F.col(key).alias("id"), F.split(text, "\n").alias("lines")).join(places, "id")
    picked = F.transform("places", lambda at: F.struct(at.alias("at"), F.get("lines", at).alias("line")))
    lines = held.select("id", F.inline(picked)).select(F.struct("id", "at").alias("first"), letters(F.col("line")).alias("letters"))
    other = lines.select(F.col("first").alias("own_first"), F.col("letters").alias("own_letters"))
    pairs = found.join(lines, "first").join(other, "own_first")
    near = pairs.where(band_distance(F.col("letters"), F.col("own_letters"), edits) <= edits)
    return near.select(F.greatest("first", "own_first").alias("later"), F.least("first", "own_first").alias("earlier"))


def repeated_lines(df: DataFrame, key: str, text: str = "text", edits: int = EDITS) -> DataFrame:
    """`key` and `kept`, one flag per line of the text, for every row of `df`.

    A line goes if an equal line, or one within `edits`, first occurs earlier in
    key and line order; this is judged on the input, not on what is left.  Lines
    without a visible character stay.  Keys must be unique but for repeats of a whole
    row, which are kept or cut alike; a null key or text has null flags.
    """
    lines = text_lines(df.where(F.col(key).isNotNull()), key, text)
    length = F.length("line")
    hashed = lines.select(
        "id", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        length.cast("int").alias("length"), F.col("line").rlike(r"\S").alias("visible"),
        F.when(length >= NEAR_FROM_CHARS, _letter_counts(F.col("line"), length)).alias("counts"),
        F.when(length >= NEAR_FROM_CHARS, _segment_keys(F.col("line"), length, edits)).alias("keys"),
    )
    place = F.struct("id", "at")
    same = hashed.where("visible").groupBy("h1", "h2").agg(F.min(place).alias("first"), *[F.any_value(c).alias(c) for c in ("length", "counts", "keys")])
    distinct = stored(same, "distinct-lines")
    near = _near_pairs(distinct, df, key, text, edits).select(F.col("later").alias("first"), F.lit(True).alias("near")).distinct()
    firsts = distinct.select("h1", "h2", "first").join(near, "first", "left")
    judged = hashed.select("id", "at", "h1", "h2").join(firsts, ["h1", "h2"], "left")
    kept = F.col("first").isNull() | (F.col("near").isNull() & (F.col("first") == place))
    flags = judged.select("id", F.struct("at", kept.alias("kept")).alias("line")).groupBy("id").agg(F.sort_array(F.collect_set("line"))["kept"].alias("kept"))
    return df.select(key).join(flags.withColumnRenamed("id", key), key, "left")


def without_repeated_lines(df: DataFrame, key: str, text: str = "text", edits: int = EDITS) -> DataFrame:
    """`df` with the repeated lines cut from its texts.

    A text of repeated lines only becomes empty, and little is left of a changed
    copy: to find such copies, compare the texts as they were.  Null texts stay null.
    """
    flags = repeated_lines(df, key, text, edits).where(F.col("kept").isNotNull()).distinct().select(F.col(key).alias("_id"), F.col("kept").alias("_kept"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: F.get("_kept", at)), "\n")
    marked = df.join(flags, F.col(key) == F.col("_id"), "left")
    return marked.withColumn(text, F.when(F.col("_kept").isNull(), F.col(text)).otherwise(left)).select(*df.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of lines and the places of those that repeat earlier ones."""
    found = repeated_lines(table(spark, data_dir, "documents"), "doc_id")
    places = F.filter(F.transform("kept", lambda kept, at: F.when(~kept, at)), lambda at: at.isNotNull())
    return found.select(
        "doc_id",
        F.coalesce(F.size("kept"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_removed"),
        places.alias("removed_lines"),
    )
