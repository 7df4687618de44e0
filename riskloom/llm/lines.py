"""Remove lines that repeat, exactly or with a few typing differences, across a corpus.

Two lines at most k edits apart share one of k + 1 equal segments, at nearly the same place.
So every distinct line is indexed under its segments, and looked up with the substrings of its
own that could be a segment of a line of similar length.  The pairs found are compared by their
edit distance, whose states are bits of one number per edit allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import join_texts, stored

_ROW = ["doc_id", "text_key"]
_PLACE = [*_ROW, "line_no"]


def _keys(line: Column, places: list[tuple[int, int, int]], edits: int) -> Column:
    """A key for each (less, number, move): the substring of ``line`` where a line that is ``less``
    characters shorter has its segment of that number, moved by ``move`` characters.

    Segments are equally long, give or take a character.  The places are data for one short
    expression, as an expression for each would be too long to be compiled well.
    """
    parts = edits + 1

    def key(line_size: Column, place: Column) -> Column:
        size, number = line_size - place["less"], place["number"]
        start, end = (number * size / parts).cast("int"), ((number + 1) * size / parts).cast("int")
        at = start + place["move"] + 1
        return F.when(at > 0, F.xxhash64(size, number, F.substring(line, at, end - start)))

    listed = F.array(*[F.struct(F.lit(less).alias("less"), F.lit(number).alias("number"), F.lit(move).alias("move"))
                       for less, number, move in places])
    return F.transform(F.array(F.length(line)), lambda size: F.transform(listed, lambda place: key(size, place)))[0]


def segment_keys(line: Column, edits: int) -> Column:
    """Keys under which a line is indexed: its length and its ``edits + 1`` segments."""
    return _keys(line, [(0, number, 0) for number in range(edits + 1)], edits)


def probe_keys(line: Column, edits: int) -> Column:
    """Keys that find every indexed line of at most this length within ``edits`` edits.

    If the first i segments hold at least i edits before a match, segment i + 1 has moved by at
    most i characters seen from the left, and by what is left of the edits seen from the right.
    """
    return _keys(line, [(less, i, move) for less in range(edits + 1) for i in range(edits + 1)
                        for move in range(max(-i, less - edits + i), min(i, less + edits - i) + 1)], edits)


#: Classes of characters that are counted to rule pairs out, frequent ones first; rare letters share one with digits.
_CLASSES = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "d", "l", "u", "c", "m", "fz05", "yq16", "wj27", "gx38", "pk49", "bv")


def letter_counts(line: Column) -> Column:
    """How often each class of characters occurs: the length of what is left of a line without the
    classes before it, and without all, modulo 8, in three bits of a number each."""
    classes = F.array(*[F.array(*[F.lit(chars[i:i + 1]) for i in range(4)]) for chars in _CLASSES])

    def noted(state: Column) -> Column:
        return F.shiftleft(state["sizes"], 3) + F.octet_length(state["rest"]) % 8

    def without(state: Column, chars: Column) -> Column:
        rest = reduce(lambda text, i: F.replace(text, chars[i], F.lit("")), range(4), state["rest"])
        return F.struct(rest.alias("rest"), noted(state).alias("sizes"))

    return F.aggregate(classes, F.struct(line.alias("rest"), F.lit(0).cast("long").alias("sizes")), without, noted)


def counts_allow(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines can be within ``edits`` edits: each changes two of the counts by one at most."""
    def count(sizes: Column, i: int) -> Column:
        return F.shiftright(sizes, 3 * i + 3) - F.shiftright(sizes, 3 * i)

    def apart(i: int) -> Column:
        change = (count(a, i) - count(b, i)).bitwiseAND(F.lit(7))
        return F.least(change, 8 - change)

    return reduce(lambda x, y: x + y, [apart(i) for i in range(len(_CLASSES))]) <= 2 * edits


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and replacements apart.

    Bit k of state e says that the characters of b read so far match those of a up to k - edits
    places further, with at most e edits; one step per character of b moves all bits at once.
    """
    band = (1 << (2 * edits + 1)) - 1

    def step(state: Column, char: Column) -> Column:
        # The characters of a travel in the state: outside it they would be split again at every step.
        at = state["at"]
        match = reduce(lambda x, y: x.bitwiseOR(y), [
            F.when(F.get(state["chars"], at + (k - edits)) == char, F.lit(1 << k)).otherwise(F.lit(0))
            for k in range(2 * edits + 1)])
        new = [state["s0"].bitwiseAND(match)]
        for e in range(1, edits + 1):
            before = state[f"s{e - 1}"]
            new.append(state[f"s{e}"].bitwiseAND(match).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                       .bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(band)))
        after = F.struct((at + 1).alias("at"), state["chars"].alias("chars"),
                         *[value.alias(f"s{e}") for e, value in enumerate(new)])
        same = F.struct((at + 1).alias("at"), state["chars"].alias("chars"), *[state[f"s{e}"].alias(f"s{e}") for e in range(edits + 1)])
        # No state is left, or all characters so far are equal and one more changes nothing.
        return (F.when(state[f"s{edits}"] == 0, state)
                .when((state["s0"] == 1 << edits) & (at >= edits) & (F.get(state["chars"], at) == char), same).otherwise(after))

    first = F.struct(F.lit(0).alias("at"), F.split(a, "").alias("chars"),
                     *[F.lit((((1 << (e + 1)) - 1) << edits) & band).alias(f"s{e}") for e in range(edits + 1)])
    ends = F.length(a) - F.length(b) + edits
    last = F.aggregate(F.filter(F.split(b, ""), lambda char: char != ""), first, step, lambda state: state[f"s{edits}"])
    return F.when(ends.between(0, 2 * edits),
                  F.getbit(last.cast("long"), F.greatest(F.lit(0), F.least(ends, F.lit(63)))) == 1).otherwise(False)


def _keys_by_length(make: Callable[[Column, int], Column], line: Column, edits: int, per_edit: int) -> Column:
    """``make(line, e)`` for every number of edits e that a line may be apart from one of similar length.

    The shorter line of a pair sets the number, so a line a little too long for e has those keys too.
    """
    size, none = F.length(line), F.array().cast("array<bigint>")
    return F.concat(*[F.when((size >= e * per_edit) & ((size < (e + 1) * per_edit + e) | F.lit(e == edits)), make(line, e)).otherwise(none)
                      for e in range(1, edits + 1)])


def _shared_start(a: Column, b: Column) -> Column:
    """Number of characters that two different strings have in common at their start."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(30))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.substring(a, F.lit(1), n + step) == F.substring(b, F.lit(1), n + step), n + step).otherwise(n))


def without_shared_ends(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Cut what two different strings have in common at both ends, which no edit has to touch."""
    for _ in range(2):
        pairs = pairs.withColumn("_same", _shared_start(F.col(a), F.col(b)))
        pairs = pairs.withColumns({name: F.reverse(F.substring(name, F.col("_same") + 1, F.length(name))) for name in (a, b)})
    return pairs.drop("_same")


def _picked(text: Column, numbers: Column, make: Callable[[Column, Column], Column]) -> Column:
    """``make(number, line)`` for the lines with the given numbers; the text is split once."""
    lines = F.array(F.split(text, "\n", -1))
    return F.transform(lines, lambda every: F.transform(numbers, lambda i: make(i, F.get(every, i))))[0]


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text of every line whose number is in ``lines`` of ``places``, a stored table by document."""
    found = join_texts(docs, places, _ROW, F.size("lines") * 4 + 50, "inner")
    lines = _picked(F.col("text"), F.col("lines"), lambda i, line: F.struct(i.alias("line_no"), line.alias("line")))
    return found.select(*_ROW, F.inline(lines))


def _by_document(places: DataFrame, name: str) -> DataFrame:
    return stored(places.groupBy(*_ROW).agg(F.array_sort(F.collect_set("line_no")).alias("lines")), name)


def remove_repeated_lines(docs: DataFrame, edits: int = 2, per_edit: int = 15) -> DataFrame:
    """Keep only the first of all lines that are equal or a few edits apart.

    Two lines may be one edit apart for every ``per_edit`` characters of the shorter one, and
    ``edits`` at most: a single letter makes another word of a short line, but a typing error of a
    long one.  ``docs`` has doc_id and text; other columns are kept.  A line goes if an equal line
    comes before it, in order of doc_id and place in the text, or if the first of its kind comes
    after a line so few edits away.  Blank lines neither count nor go, except in texts that lose
    other lines.

    Returns the columns of ``docs`` with the new text, one row per input row, and n_lines and
    n_removed (bigint) in place of columns of those names.  A null text stays null and has no
    lines; a row without doc_id stays as it is and removes nothing elsewhere.  Equal rows count
    as one document.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("doc_id is not null")
    lines = keyed.select(*_ROW, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where("trim(line) <> ''")
    firsts = (lines.groupBy(F.xxhash64("line").alias("key"), F.xxhash64(F.lit(7), "line").alias("key2"))
              .agg(F.min(F.struct(*_PLACE)).alias("first"), F.max(F.length("line")).alias("size")))
    firsts = stored(firsts.select("first.*", "size"), "first-lines")

    distinct = _lines_at(keyed, _by_document(firsts.where(F.col("size") >= per_edit), "lines-by-document"))
    place, line = F.struct(*_PLACE), F.col("line")
    keyed_lines = stored(distinct.select(place.alias("place"), letter_counts(line).alias("counts"),
                                         _keys_by_length(segment_keys, line, edits, per_edit).alias("keys"),
                                         _keys_by_length(probe_keys, line, edits, per_edit).alias("probes")),
                         "line-keys")
    index = keyed_lines.select(F.col("place").alias("a"), F.col("counts").alias("counts_a"), F.explode("keys").alias("key"))
    probes = keyed_lines.select(F.col("place").alias("b"), F.col("counts").alias("counts_b"), F.explode("probes").alias("probe"))
    possible = (F.col("a") != F.col("b")) & counts_allow(F.col("counts_a"), F.col("counts_b"), edits)
    pairs = stored(index.join(probes, (F.col("key") == F.col("probe")) & possible)
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    compared = pairs.select("a.*").union(pairs.select("b.*"))
    texts = stored(_lines_at(keyed, _by_document(compared, "compared-lines")).select(place.alias("at"), "line"),
                   "compared-texts")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (pairs.join(texts.select(F.col("at").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("at").alias("b"), F.col("line").alias("line_b")), "b"))
    allowed = F.least(F.lit(edits), F.floor(F.least(F.length("line_a"), F.length("line_b")) / per_edit))
    compared = compared.withColumn("allowed", allowed)
    # Few bytes but much work: written in many parts, or Spark would compare all pairs in one task.
    compared = stored(without_shared_ends(compared.repartition(parts), "line_a", "line_b"), "pairs-with-texts")
    near = reduce(lambda x, y: x | y, [(F.col("allowed") == e) & within_edits(F.col("line_a"), F.col("line_b"), e)
                                       for e in range(1, edits + 1)])
    near = compared.where(near).select("b.*").distinct()
    left = _by_document(firsts.join(stored(near, "near-lines"), _PLACE, "left_anti"), "kept-lines")

    left = left.select(F.struct(*_ROW).alias("_row"), F.col("lines").alias("_kept"))
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    joined = join_texts(docs.withColumn("_row", row), left, "_row", F.size("_kept") * 4 + 50, "left")
    total = F.when(F.col("text").isNull(), 0).otherwise(
        F.size(F.filter(F.split("text", "\n", -1), lambda line: F.trim(line) != "")))
    kept = F.when(F.col("doc_id").isNull(), total).otherwise(F.coalesce(F.size("_kept"), F.lit(0)))
    text = F.when(total == kept, F.col("text")).otherwise(
        F.array_join(_picked(F.col("text"), F.coalesce("_kept", F.array().cast("array<int>")), lambda i, line: line), "\n"))
    counts = {"n_lines": total.cast("long"), "n_removed": (total - kept).cast("long")}
    others = [F.col(name) if name != "text" else text.alias("text") for name in docs.columns if name not in counts]
    return joined.select(*others, *[value.alias(name) for name, value in counts.items()])
